-- Every raw row, with its text read strictly.
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN TRY_CAST(date AS DATE) END AS day,
        CASE WHEN regexp_full_match(failure, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(trim(failure) AS DOUBLE) END AS failure_value,
        coalesce(failure_value = 1, false) AS failed,
        coalesce(serial_number <> '', false) AS has_serial,
        CASE
            WHEN model LIKE 'CT%' THEN 'Crucial'
            WHEN model LIKE 'DELLBOSS%' THEN 'Dell BOSS'
            WHEN model LIKE 'HGST%' THEN 'HGST'
            WHEN model LIKE 'Seagate%' OR model LIKE 'ST%' THEN 'Seagate'
            WHEN model LIKE 'TOSHIBA%' THEN 'Toshiba'
            WHEN model LIKE 'WDC%' THEN 'Western Digital'
            ELSE 'Others'
        END AS brand
    FROM drive_days
),
-- The rows that name a drive and a real date.
usable AS (SELECT * FROM parsed WHERE has_serial AND day IS NOT NULL),
-- The two measures per day and brand.
counts AS (
    SELECT day, brand, count(*) FILTER (has_serial) AS drive_count, count(*) FILTER (failed) AS drive_failures
    FROM parsed GROUP BY ALL
),
published_daily AS (
    SELECT coalesce(day::VARCHAR, '') AS date,
        sum(drive_count)::BIGINT AS drive_count, sum(drive_failures)::BIGINT AS drive_failures
    FROM counts GROUP BY ALL
),
published_yearly AS (
    SELECT year(day)::INT AS year,
        sum(drive_count)::BIGINT AS drive_count, sum(drive_failures)::BIGINT AS drive_failures
    FROM counts GROUP BY ALL
),
published_yearly_brand AS (
    SELECT year(day)::INT AS year, brand,
        sum(drive_count)::BIGINT AS drive_count, sum(drive_failures)::BIGINT AS drive_failures
    FROM counts GROUP BY ALL
),
-- Distinct drive-days, failed if any of their rows failed.
observed AS (SELECT serial_number, day, bool_or(failed) AS failed FROM usable GROUP BY ALL),
usual_models AS (
    SELECT serial_number, model FROM usable WHERE model IS NOT NULL GROUP BY serial_number, model
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY count(*) DESC, model) = 1
),
-- One row per drive.
spans AS (
    SELECT serial_number, any_value(model) AS model, min(day) AS first_day, max(day) AS last_day,
        min(day) FILTER (failed) AS failed_day
    FROM observed LEFT JOIN usual_models USING (serial_number) GROUP BY serial_number
),
-- Tickets with their day, and their serial numbers as printed on the drives.
tickets AS (
    SELECT *, swapped_at::DATE AS swap_day,
        translate(trim(old_serial, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS old_drive,
        translate(trim(new_serial, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_drive
    FROM drive_swaps
),
slot_occupants AS (
    SELECT pod_id, pod_slot_num, day,
        translate(trim(serial_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS drive
    FROM usable WHERE pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pod_id, pod_slot_num, day ORDER BY received_at DESC, drive DESC) = 1
),
-- Each time that another drive reports from a slot.
changes_of_drive AS (
    SELECT pod_id, pod_slot_num, lag(drive) OVER slot AS old_serial, lag(day) OVER slot AS old_last_day,
        drive AS new_serial, day AS new_first_day
    FROM slot_occupants WINDOW slot AS (PARTITION BY pod_id, pod_slot_num ORDER BY day)
    QUALIFY old_serial <> new_serial
),
-- The correction in force for each drive-day that has one.
winning_corrections AS (
    SELECT serial_number, TRY_CAST(date AS DATE) AS day, change_kind, model, capacity_bytes,
        coalesce(regexp_full_match(failure, ' *\+?0*1(\.0+)? *'), false) AS failed
    FROM drive_corrections
    WHERE serial_number <> '' AND change_kind IN ('upsert', 'delete') AND date >= '0001'
        AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number, date ORDER BY issued_at DESC, correction_id DESC) = 1
)
