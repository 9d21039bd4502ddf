SELECT year(day)::INT AS year, count(*) AS drive_count,
    count(DISTINCT (serial_number, day)) AS days_observed,
    count(DISTINCT serial_number) AS drives,
    count(DISTINCT serial_number) FILTER (year(first_day) = year(day)) AS new_drives,
    count(DISTINCT serial_number) FILTER (failed) AS failed_drives
FROM usable JOIN spans USING (serial_number)
GROUP BY ALL
