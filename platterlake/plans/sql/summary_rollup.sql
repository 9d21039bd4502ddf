WITH periods AS (
    SELECT 'month' AS level, strftime(day, '%Y-%m') AS period, * FROM counts WHERE day IS NOT NULL
    UNION ALL SELECT 'quarter', strftime(day, '%Y') || '-Q' || quarter(day), * FROM counts WHERE day IS NOT NULL
    UNION ALL SELECT 'year', strftime(day, '%Y'), * FROM counts WHERE day IS NOT NULL
    UNION ALL SELECT 'total', 'all', * FROM counts
)
SELECT level, period, coalesce(brand, 'All') AS brand,
    sum(drive_count)::BIGINT AS drive_count, sum(drive_failures)::BIGINT AS drive_failures
FROM periods GROUP BY GROUPING SETS ((level, period, brand), (level, period))
