WITH durations AS (
    SELECT model, (coalesce(failed_day, last_day) - first_day + 1)::INT AS duration, failed_day IS NOT NULL AS failed
    FROM spans
),
steps AS (
    SELECT model, duration,
        (SELECT count(*) FROM durations d WHERE d.model IS NOT DISTINCT FROM f.model AND d.duration >= f.duration)
            AS at_risk,
        failures
    FROM (SELECT model, duration, count(*) AS failures FROM durations WHERE failed GROUP BY ALL) f
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY duration) AS survival FROM steps
