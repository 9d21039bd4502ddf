WITH failures AS (
    SELECT serial_number, spans.model, failed_day, max(smart_9_raw) AS power_on_hours
    FROM spans JOIN usable USING (serial_number)
    WHERE day <= failed_day AND smart_9_raw >= 0
    GROUP BY ALL
)
SELECT failures.*, 730 * warranty_months::BIGINT - power_on_hours AS hours_left, price_cents
FROM failures JOIN drive_models USING (model)
WHERE hours_left > 0
