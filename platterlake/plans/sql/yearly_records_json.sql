SELECT count(*) AS record_count,
    concat('[', string_agg(
        concat('{"year":', coalesce(year::VARCHAR, 'null'), ',"drive_count":', drive_count,
            ',"drive_failures":', drive_failures, '}'),
        ',' ORDER BY year NULLS FIRST), ']') AS body
FROM published_yearly
