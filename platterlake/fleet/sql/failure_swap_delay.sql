WITH matched AS (
    SELECT serial_number, failed_day, swap_id, new_serial, swapped_at::DATE AS swap_day
    FROM spans LEFT JOIN drive_swaps ON old_serial = serial_number AND swapped_at >= failed_day
    WHERE failed_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY swapped_at, swap_id) = 1
)
SELECT serial_number, failed_day, swap_id, new_serial, (swap_day - failed_day)::INT AS delay_days,
    (SELECT min(day) FROM observed o WHERE o.serial_number = new_serial AND day >= swap_day) AS back_in_service
FROM matched
