WITH listings AS (
    SELECT DISTINCT serial_number, pod_id, pod_slot_num, TRY_CAST(date AS DATE) AS day
    FROM slot_reports
    WHERE serial_number <> '' AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL AND date >= '0001'
        AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
),
sightings AS (
    SELECT DISTINCT serial_number, pod_id, pod_slot_num, day
    FROM usable WHERE pod_id IS NOT NULL AND pod_slot_num IS NOT NULL
),
-- Each listing with the latest day, up to its own, on which its drive reported from any slot, and from this one.
compared AS (
    SELECT l.*, anywhere.day AS last_anywhere, here.day AS last_here, max(l.day) OVER (PARTITION BY l.pod_id) AS latest_list
    FROM listings l
    ASOF LEFT JOIN (SELECT DISTINCT serial_number, day FROM sightings) anywhere
        ON anywhere.serial_number = l.serial_number AND l.day >= anywhere.day
    ASOF LEFT JOIN sightings here
        ON here.serial_number = l.serial_number AND here.pod_id = l.pod_id AND here.pod_slot_num = l.pod_slot_num
        AND l.day >= here.day
),
judged AS (
    SELECT compared.*,
        CASE
            WHEN failed_day < day THEN 'failed'
            WHEN last_day < day AND (SELECT max(day) FROM usable) - last_day > 7 THEN 'retired'
            WHEN last_here < last_anywhere THEN 'elsewhere'
        END AS reason
    FROM compared JOIN spans USING (serial_number)
)
SELECT serial_number, pod_id, pod_slot_num, reason, min(day) AS first_day, max(day) AS last_day,
    count(*) AS stale_days, max(day) = max(latest_list) AS still_listed
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
