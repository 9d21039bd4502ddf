SELECT row_number() OVER (ORDER BY date) AS position,
    concat('{"date":"', date, '","drive_count":', drive_count, ',"drive_failures":', drive_failures, '}') AS record
FROM published_daily
