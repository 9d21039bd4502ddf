SELECT serial_number, day, model, failed, smart_194_raw, received_at,
    count(*) OVER (PARTITION BY serial_number, day) AS copies
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY serial_number, day
    ORDER BY received_at DESC, failed DESC, model DESC NULLS LAST, smart_194_raw DESC NULLS LAST) = 1
