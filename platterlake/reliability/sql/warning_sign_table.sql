WITH readings AS (
    SELECT serial_number, failed_day IS NOT NULL AS fails, counter, reading
    FROM (SELECT usable.*, failed_day FROM usable JOIN spans USING (serial_number))
        UNPIVOT (reading FOR counter IN (smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw))
    WHERE failed_day IS NULL OR day < failed_day
),
drives AS (
    SELECT coalesce(counter, 'any') AS counter, fails, bool_or(reading > 0) AS warned
    FROM readings GROUP BY GROUPING SETS ((serial_number, fails, counter), (serial_number, fails))
),
counters AS (
    SELECT unnest(['smart_5_raw', 'smart_187_raw', 'smart_188_raw', 'smart_197_raw', 'smart_198_raw', 'any']) AS counter
)
SELECT counter,
    count(*) FILTER (fails) AS failed_drives, count(*) FILTER (fails AND warned) AS failed_warned,
    count(*) FILTER (NOT fails) AS other_drives, count(*) FILTER (NOT fails AND warned) AS other_warned,
    failed_warned / nullif(failed_drives, 0) AS recall,
    failed_warned / nullif(failed_warned + other_warned, 0) AS precision
FROM counters LEFT JOIN drives USING (counter) GROUP BY counter
