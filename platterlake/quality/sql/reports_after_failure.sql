SELECT serial_number, failed_day AS first_failure, last_day,
    count(*) AS days_after, count(*) FILTER (failed) AS later_failures
FROM spans JOIN observed USING (serial_number)
WHERE day > failed_day
GROUP BY ALL
