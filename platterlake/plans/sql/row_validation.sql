SELECT * FROM (
    SELECT date, serial_number, model, capacity_bytes, failure, source_archive,
        concat_ws(',',
            if(day IS NULL, 'bad_date', NULL),
            if(has_serial, NULL, 'no_serial'),
            if(model <> '', NULL, 'no_model'),
            if(failure_value IN (0, 1), NULL, 'bad_failure'),
            if(capacity_bytes > 0, NULL, 'bad_capacity')) AS reasons
    FROM parsed
)
WHERE reasons <> ''
