WITH members AS (SELECT *, date_trunc('month', first_day)::DATE AS cohort FROM spans),
followed AS (
    SELECT *, unnest(generate_series(cohort, (SELECT max(day) FROM usable), INTERVAL 1 MONTH))::DATE AS month
    FROM members
),
seen AS (SELECT DISTINCT serial_number, date_trunc('month', day)::DATE AS month, true AS reported FROM usable)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS cohort_size,
    count(reported) AS reporting, count(*) FILTER (date_trunc('month', failed_day) <= month) AS failed_so_far,
    count(reported) / count(*) AS retention
FROM followed LEFT JOIN seen USING (serial_number, month)
GROUP BY cohort, month
