WITH days AS (
    SELECT serial_number, day, max(datacenter) AS datacenter, max(capacity_bytes) FILTER (capacity_bytes > 0) AS size
    FROM usable GROUP BY ALL
),
bridged AS (
    SELECT day, datacenter, last_value(size IGNORE NULLS) OVER (PARTITION BY serial_number ORDER BY day) AS size
    FROM days
)
SELECT day, datacenter, count(*) AS drives, count(*) - count(size) AS unknown_drives,
    coalesce(sum(size), 0)::DOUBLE / 1e12 AS capacity_tb
FROM bridged GROUP BY ALL
