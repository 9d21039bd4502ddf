WITH earlier AS (
    SELECT coalesce(day::VARCHAR, '') AS date,
        count(*) FILTER (has_serial) AS previous_count, count(*) FILTER (failed) AS previous_failures
    FROM parsed WHERE received_at < TIMESTAMP '2020-01-01' GROUP BY ALL
)
SELECT *,
    CASE
        WHEN previous_count IS NULL THEN 'inserted'
        WHEN previous_count <> drive_count OR previous_failures <> drive_failures THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM published_daily LEFT JOIN earlier USING (date)
