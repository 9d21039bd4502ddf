WITH compared AS (
    SELECT day, observed.failed IS NOT NULL AS existed, coalesce(observed.failed, false) AS had_failed,
        change_kind = 'upsert' AS stays, change_kind = 'upsert' AND winning_corrections.failed AS now_failed
    FROM winning_corrections LEFT JOIN observed USING (serial_number, day)
)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS corrected_days,
    count(*) FILTER (stays AND NOT existed) AS days_added,
    count(*) FILTER (existed AND NOT stays) AS days_withdrawn,
    count(*) FILTER (now_failed AND NOT had_failed) AS failures_added,
    count(*) FILTER (had_failed AND NOT now_failed) AS failures_withdrawn
FROM compared GROUP BY ALL
