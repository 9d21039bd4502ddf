WITH base AS (
    SELECT serial_number, day, max(model) AS model, max(capacity_bytes) AS capacity_bytes, bool_or(failed) AS failed
    FROM usable GROUP BY ALL
)
SELECT *, 'base' AS origin FROM base ANTI JOIN winning_corrections USING (serial_number, day)
UNION ALL
SELECT c.serial_number, c.day, c.model, c.capacity_bytes, c.failed, if(base.failed IS NULL, 'inserted', 'updated')
FROM winning_corrections c LEFT JOIN base USING (serial_number, day)
WHERE c.change_kind = 'upsert'
