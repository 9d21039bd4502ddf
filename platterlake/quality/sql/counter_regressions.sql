WITH readings AS (
    SELECT serial_number, counter, day, max(reading) AS reading
    FROM usable UNPIVOT (reading FOR counter IN (smart_9_raw, smart_12_raw, smart_241_raw))
    GROUP BY ALL
)
SELECT *, lag(day) OVER history AS previous_day, lag(reading) OVER history AS previous_reading
FROM readings
WINDOW history AS (PARTITION BY serial_number, counter ORDER BY day)
QUALIFY reading < previous_reading
