WITH RECURSIVE links AS (
    SELECT new_serial AS serial_number, old_serial AS predecessor FROM drive_swaps
    WHERE old_serial <> '' AND new_serial <> '' AND old_serial <> new_serial
    QUALIFY row_number() OVER (PARTITION BY new_serial ORDER BY swapped_at NULLS LAST, swap_id) = 1
),
drives AS (
    SELECT * FROM (SELECT old_serial AS serial_number FROM drive_swaps UNION SELECT new_serial FROM drive_swaps)
    LEFT JOIN links USING (serial_number) WHERE serial_number <> ''
),
-- Walking forward from the origins never reaches a loop.
lines AS (
    SELECT serial_number, serial_number AS origin, 0 AS depth FROM drives WHERE predecessor IS NULL
    UNION ALL
    SELECT links.serial_number, origin, depth + 1 FROM lines JOIN links ON predecessor = lines.serial_number
)
SELECT * FROM drives LEFT JOIN lines USING (serial_number)
