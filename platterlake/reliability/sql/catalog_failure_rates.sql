SELECT catalog.model IS NOT NULL AS listed, media, rated_gb, count(DISTINCT units.model) AS models,
    count(*) AS days_observed, count(*) FILTER (failed) AS failures, 36500 * failures / days_observed AS afr,
    coalesce(sum(price_cents) FILTER (failed), 0)::BIGINT AS loss_cents
FROM (SELECT serial_number, day, model, bool_or(failed) AS failed FROM usable GROUP BY ALL) units
LEFT JOIN drive_models catalog ON units.model = catalog.model
GROUP BY listed, media, rated_gb
