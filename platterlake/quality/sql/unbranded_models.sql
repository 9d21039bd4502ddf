SELECT model,
    CASE
        WHEN tidy LIKE 'CT%' THEN 'Crucial'
        WHEN tidy LIKE 'DELLBOSS%' THEN 'Dell BOSS'
        WHEN tidy LIKE 'HGST%' THEN 'HGST'
        WHEN tidy LIKE 'SEAGATE%' OR tidy LIKE 'ST%' THEN 'Seagate'
        WHEN tidy LIKE 'TOSHIBA%' THEN 'Toshiba'
        WHEN tidy LIKE 'WDC%' THEN 'Western Digital'
    END AS likely_brand,
    count(DISTINCT serial_number) FILTER (has_serial) AS drives,
    count(*) FILTER (has_serial) AS drive_count,
    count(*) FILTER (failed) AS drive_failures
FROM (
    SELECT *, translate(replace(model, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM parsed WHERE brand = 'Others'
)
GROUP BY ALL
