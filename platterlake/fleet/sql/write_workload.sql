WITH readings AS (SELECT serial_number, day, max(smart_241_raw) AS total FROM usable WHERE smart_241_raw >= 0 GROUP BY ALL),
steps AS (
    SELECT serial_number, day, total - lag(total) OVER history AS blocks, day - lag(day) OVER history AS days
    FROM readings WINDOW history AS (PARTITION BY serial_number ORDER BY day) QUALIFY blocks >= 0
)
SELECT model, date_trunc('month', day)::DATE AS month, count(DISTINCT serial_number) AS drives,
    sum(days)::BIGINT AS days_covered, (sum(blocks) * 512)::DOUBLE / 1e12 AS written_tb,
    1000 * written_tb / days_covered AS gb_per_day
FROM steps JOIN spans USING (serial_number)
GROUP BY model, month
