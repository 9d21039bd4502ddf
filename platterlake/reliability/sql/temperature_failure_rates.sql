WITH days AS (
    SELECT serial_number, day, bool_or(failed) AS failed,
        max(smart_194_raw) FILTER (smart_194_raw BETWEEN 1 AND 99) AS celsius
    FROM usable GROUP BY ALL
),
bands AS (
    SELECT failed, (sum(celsius) OVER week // nullif(5 * count(celsius) OVER week, 0) * 5)::INT AS band_celsius
    FROM days
    WINDOW week AS (
        PARTITION BY serial_number ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT band_celsius, count(*) AS days_observed, count(*) FILTER (failed) AS failures,
    36500 * failures / days_observed AS afr
FROM bands GROUP BY band_celsius
