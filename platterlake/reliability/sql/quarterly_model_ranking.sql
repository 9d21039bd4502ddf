WITH quarters AS (
    SELECT year(day)::INT AS year, quarter(day)::INT AS quarter, model,
        count(*) AS days_observed, count(*) FILTER (failed) AS failures
    FROM (SELECT model, serial_number, day, bool_or(failed) AS failed FROM usable WHERE model IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
rated AS (
    SELECT *, 36500 * failures / days_observed AS afr,
        36500 * sum(failures) OVER so_far / sum(days_observed) OVER so_far AS lifetime_afr
    FROM quarters WINDOW so_far AS (PARTITION BY model ORDER BY year, quarter)
)
SELECT *, (rank() OVER (PARTITION BY year, quarter ORDER BY afr))::INT AS afr_rank FROM rated WHERE days_observed >= 90
