WITH models AS (
    SELECT model, count(DISTINCT serial_number) AS drives, count(*) AS days_observed, count(*) FILTER (failed) AS failures
    FROM (SELECT model, serial_number, day, bool_or(failed) AS failed FROM usable GROUP BY ALL)
    GROUP BY model
),
terms AS (
    SELECT *, days_observed::DOUBLE AS n, failures / n AS p, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS spread
    FROM models
)
SELECT model, drives, days_observed, failures, 36500 * failures / days_observed AS afr,
    if(failures = 0, 0, 36500 * (centre - spread)) AS afr_low, 36500 * (centre + spread) AS afr_high
FROM terms
