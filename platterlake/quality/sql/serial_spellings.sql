WITH spellings AS (
    SELECT serial_number, count(*) AS drive_count, count(*) FILTER (failed) AS drive_failures,
        translate(trim(serial_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS drive
    FROM parsed WHERE has_serial GROUP BY serial_number
)
SELECT serial_number,
    first_value(serial_number) OVER (PARTITION BY drive ORDER BY drive_count DESC, serial_number) AS usual_serial,
    drive_count, drive_failures
FROM spellings QUALIFY serial_number <> usual_serial
