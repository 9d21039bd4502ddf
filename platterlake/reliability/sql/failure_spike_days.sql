WITH days AS (
    SELECT day, sum(drive_count)::BIGINT AS drive_count, sum(drive_failures)::BIGINT AS drive_failures
    FROM counts WHERE day IS NOT NULL GROUP BY day
),
expectations AS (
    SELECT today.*, sum(base.drive_failures) / nullif(sum(base.drive_count), 0) * today.drive_count AS expected
    FROM days today JOIN days base ON today.day - base.day BETWEEN 1 AND 28
    GROUP BY today.day, today.drive_count, today.drive_failures
)
SELECT *, (drive_failures - expected) / sqrt(expected) AS score
FROM expectations WHERE expected > 0 AND drive_failures >= 2 AND score > 3
