SELECT age_band, count(DISTINCT serial_number) AS drives, count(*) AS days_observed,
    count(*) FILTER (failed) AS failures, 36500 * failures / days_observed AS afr
FROM (
    SELECT serial_number, bool_or(failed) AS failed, max(smart_9_raw) FILTER (smart_9_raw >= 0) // 4380 AS age_band
    FROM usable GROUP BY serial_number, day
)
GROUP BY age_band
