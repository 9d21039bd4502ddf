WITH slot_days AS (
    SELECT pod_id, pod_slot_num, TRY_CAST(date AS DATE) AS day, list(DISTINCT serial_number) AS listed
    FROM slot_reports
    WHERE serial_number <> '' AND pod_id IS NOT NULL AND pod_slot_num IS NOT NULL AND date >= '0001'
        AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, max(day) OVER (PARTITION BY pod_id, pod_slot_num) AS latest,
        max(day) FILTER (len(listed) = 1) OVER (PARTITION BY pod_id, pod_slot_num ORDER BY day) AS last_calm
    FROM slot_days
)
SELECT pod_id, pod_slot_num, min(day) AS first_day, max(day) AS last_day, count(*) AS conflict_days,
    list_sort(list_distinct(flatten(list(listed)))) AS serials, max(len(listed)) AS peak_drives,
    max(day) = max(latest) AS ongoing
FROM numbered WHERE len(listed) > 1
GROUP BY pod_id, pod_slot_num, last_calm
