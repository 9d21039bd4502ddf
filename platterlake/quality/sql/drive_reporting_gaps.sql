WITH gaps AS (
    SELECT serial_number, lag(day) OVER (PARTITION BY serial_number ORDER BY day) + 1 AS gap_start, day - 1 AS gap_end
    FROM observed QUALIFY gap_start <= gap_end
),
fleet_days AS (SELECT DISTINCT day FROM usable)
SELECT serial_number, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
    (gap_end - gap_start + 1 - count(day))::INT AS outage_days
FROM gaps LEFT JOIN fleet_days ON day BETWEEN gap_start AND gap_end
GROUP BY serial_number, gap_start, gap_end
