WITH RECURSIVE failures AS (
    SELECT serial_number, failed_day, max(vault_id) AS vault_id, max(pod_id) AS pod_id
    FROM usable JOIN spans USING (serial_number) WHERE failed AND day = failed_day GROUP BY ALL
),
links AS (
    SELECT a.serial_number AS near, b.serial_number AS far FROM failures a JOIN failures b USING (vault_id)
    WHERE abs(a.failed_day - b.failed_day) <= 2
    UNION
    SELECT a.serial_number, b.serial_number FROM failures a JOIN failures b USING (pod_id)
    WHERE abs(a.failed_day - b.failed_day) <= 14
),
reached AS (
    SELECT serial_number, serial_number AS member FROM failures
    UNION
    SELECT serial_number, far FROM reached JOIN links ON near = member
)
SELECT own.serial_number, own.failed_day, min(member) AS incident, count(*) AS incident_size,
    min(other.failed_day) AS incident_start, max(other.failed_day) AS incident_end
FROM failures own JOIN reached USING (serial_number) JOIN failures other ON other.serial_number = member
GROUP BY ALL
