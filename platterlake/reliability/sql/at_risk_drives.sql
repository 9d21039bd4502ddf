WITH recent AS (
    SELECT usable.* FROM usable JOIN spans USING (serial_number)
    WHERE failed_day IS NULL AND (SELECT max(day) FROM usable) - day < 14
),
readings AS (
    SELECT serial_number, counter, day, max(reading) AS reading
    FROM recent UNPIVOT (reading FOR counter IN (smart_5_raw, smart_187_raw, smart_197_raw, smart_198_raw))
    GROUP BY ALL
),
rises AS (
    SELECT serial_number, greatest(arg_max(reading, day) - arg_min(reading, day), 0) AS rise
    FROM readings GROUP BY serial_number, counter
),
growths AS (SELECT serial_number, sum(rise)::BIGINT AS growth FROM rises GROUP BY ALL HAVING growth > 0),
places AS (SELECT serial_number, max(datacenter) AS datacenter FROM recent GROUP BY ALL)
SELECT datacenter,
    (row_number() OVER (PARTITION BY datacenter ORDER BY growth DESC, serial_number))::INT AS position,
    serial_number, growth
FROM growths JOIN places USING (serial_number)
QUALIFY position <= 20
