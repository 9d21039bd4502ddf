SELECT day, serial_number, model, failure, source_archive
FROM parsed WHERE year(day) IN (2019, 2020) AND quarter(day) IN (1, 3)
