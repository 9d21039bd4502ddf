WITH calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM usable),
days AS (SELECT day, count(serial_number) AS drives FROM calendar LEFT JOIN observed USING (day) GROUP BY day)
SELECT day, drives,
    max(drives) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
    CASE WHEN drives = 0 THEN 'missing' WHEN drives < baseline / 2 THEN 'thin' ELSE 'ok' END AS status
FROM days
