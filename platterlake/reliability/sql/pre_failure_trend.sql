WITH readings AS (
    SELECT serial_number, counter, (failed_day - day)::INT AS days_before, max(reading) AS reading
    FROM (SELECT usable.*, failed_day FROM usable JOIN spans USING (serial_number))
        UNPIVOT (reading FOR counter IN (smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw))
    WHERE failed_day - day BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT counter, days_before, count(*) AS drives, avg((reading > 0)::INT) AS nonzero_share,
    median(reading)::DOUBLE AS median_reading, max(reading) AS max_reading
FROM readings GROUP BY ALL
