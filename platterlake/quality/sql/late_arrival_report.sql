SELECT source_archive, datacenter, count(*) AS row_count,
    count(*) FILTER (delay > 1) AS late_rows,
    count(*) FILTER (delay > 1 AND failed) AS late_failures,
    count(DISTINCT day) FILTER (delay > 1) AS days_touched,
    max(delay)::INT AS max_delay,
    median(delay) FILTER (delay > 1)::DOUBLE AS median_late_delay
FROM (SELECT *, received_at::DATE - day AS delay FROM parsed WHERE day IS NOT NULL)
GROUP BY ALL
