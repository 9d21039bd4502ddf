SELECT model, attribute, count(*) AS row_count, count(reading) AS filled_count,
    count(*) FILTER (reading <> 0) AS nonzero_count, count(reading) / count(*) AS filled_share,
    min(reading) AS min_value, max(reading) AS max_value
FROM drive_days UNPIVOT INCLUDE NULLS (reading FOR attribute IN (COLUMNS('^smart_')))
GROUP BY ALL
