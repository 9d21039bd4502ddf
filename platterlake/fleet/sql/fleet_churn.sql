WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE AS month
    FROM usable
),
retirements AS (SELECT last_day FROM spans WHERE failed_day IS NULL AND (SELECT max(day) FROM usable) - last_day > 7),
changes AS (
    SELECT month,
        (SELECT count(*) FROM spans WHERE date_trunc('month', first_day) = month) AS joined,
        (SELECT count(*) FROM spans WHERE date_trunc('month', failed_day) = month) AS failed,
        (SELECT count(*) FROM retirements WHERE date_trunc('month', last_day) = month) AS retired
    FROM months
)
SELECT *, (sum(joined - failed - retired) OVER (ORDER BY month))::BIGINT AS fleet_size FROM changes
