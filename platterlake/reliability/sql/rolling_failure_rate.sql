SELECT brand, day, drive_count, drive_failures, 36500 * drive_failures / nullif(drive_count, 0) AS afr
FROM (
    SELECT today.brand, today.day,
        sum(recent.drive_count)::BIGINT AS drive_count, sum(recent.drive_failures)::BIGINT AS drive_failures
    FROM counts today JOIN counts recent ON today.brand = recent.brand AND today.day - recent.day BETWEEN 0 AND 29
    GROUP BY ALL
)
