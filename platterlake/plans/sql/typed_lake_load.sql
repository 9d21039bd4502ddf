SELECT day, year(day)::INT AS year, quarter(day)::INT AS quarter,
    nullif(serial_number, '') AS serial_number, nullif(model, '') AS model, failure_value, failed::INT AS failed
FROM parsed
