WITH fates AS (
    SELECT p.day, p.brand, p.failed,
        CASE
            WHEN NOT has_serial OR p.day IS NULL THEN 'quarantined'
            WHEN row_number() OVER (
                PARTITION BY p.serial_number, p.day ORDER BY received_at DESC, p.failed DESC, p.model DESC NULLS LAST
            ) > 1 THEN 'superseded'
            WHEN c.change_kind IS NOT NULL THEN 'removed'
            ELSE 'remaining'
        END AS fate
    FROM parsed p LEFT JOIN winning_corrections c ON c.serial_number = p.serial_number AND c.day = p.day
    UNION ALL
    SELECT day,
        CASE
            WHEN model LIKE 'CT%' THEN 'Crucial'
            WHEN model LIKE 'DELLBOSS%' THEN 'Dell BOSS'
            WHEN model LIKE 'HGST%' THEN 'HGST'
            WHEN model LIKE 'Seagate%' OR model LIKE 'ST%' THEN 'Seagate'
            WHEN model LIKE 'TOSHIBA%' THEN 'Toshiba'
            WHEN model LIKE 'WDC%' THEN 'Western Digital'
            ELSE 'Others'
        END,
        failed, 'added'
    FROM winning_corrections WHERE change_kind = 'upsert'
)
SELECT day, brand,
    count(*) FILTER (fate <> 'added') AS rows_read,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'removed') AS removed,
    count(*) FILTER (fate = 'added') AS added,
    count(*) FILTER (fate IN ('remaining', 'added')) AS drive_count,
    count(*) FILTER (fate IN ('remaining', 'added') AND failed) AS drive_failures
FROM fates GROUP BY ALL
