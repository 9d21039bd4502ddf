WITH models AS (
    SELECT model, count(*) FILTER (has_serial) AS drive_count, count(*) FILTER (failed) AS drive_failures
    FROM parsed GROUP BY model
)
SELECT model, min(rule_id) AS rule_id, coalesce(arg_min(label, rule_id), 'Others') AS label,
    count(rule_id) AS matching_rules, drive_count, drive_failures
FROM models LEFT JOIN brand_rules ON starts_with(model, model_prefix)
GROUP BY model, drive_count, drive_failures
