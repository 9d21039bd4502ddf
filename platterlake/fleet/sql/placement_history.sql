WITH places AS (
    SELECT serial_number, day, pod_id, pod_slot_num FROM usable
    WHERE pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY serial_number, day ORDER BY received_at DESC, pod_id DESC, pod_slot_num DESC) = 1
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY serial_number ORDER BY day)
            - row_number() OVER (PARTITION BY serial_number, pod_id, pod_slot_num ORDER BY day) AS stay
    FROM places
)
SELECT serial_number, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY serial_number ORDER BY min(day)) AS valid_to,
    max(day) AS last_day, pod_id, pod_slot_num, count(*) AS days_seen
FROM numbered GROUP BY serial_number, pod_id, pod_slot_num, stay
