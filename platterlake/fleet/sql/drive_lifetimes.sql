SELECT serial_number, spans.model, first_day, last_day, count(DISTINCT day) AS days_seen, failed_day,
    max(smart_9_raw) AS power_on_hours,
    CASE
        WHEN failed_day IS NOT NULL THEN 'failed'
        WHEN (SELECT max(day) FROM usable) - last_day > 7 THEN 'retired'
        ELSE 'active'
    END AS status
FROM spans JOIN usable USING (serial_number)
GROUP BY serial_number, spans.model, first_day, last_day, failed_day
