SELECT 'daily' AS chart,
    coalesce(list(date ORDER BY date), []) AS labels,
    coalesce(list(drive_count ORDER BY date), []) AS drive_count,
    coalesce(list(drive_failures ORDER BY date), []) AS drive_failures
FROM published_daily
UNION ALL
SELECT 'yearly',
    coalesce(list(coalesce(year::VARCHAR, '') ORDER BY year NULLS FIRST), []),
    coalesce(list(drive_count ORDER BY year NULLS FIRST), []),
    coalesce(list(drive_failures ORDER BY year NULLS FIRST), [])
FROM published_yearly
