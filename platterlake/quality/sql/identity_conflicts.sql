WITH named AS (
    SELECT serial_number, model, if(capacity_bytes > 0, capacity_bytes, NULL) AS capacity FROM parsed WHERE has_serial
),
models AS (
    SELECT serial_number, model AS usual_model FROM named WHERE model IS NOT NULL GROUP BY serial_number, model
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY count(*) DESC, model) = 1
),
capacities AS (
    SELECT serial_number, capacity AS usual_capacity FROM named WHERE capacity IS NOT NULL
    GROUP BY serial_number, capacity
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY count(*) DESC, capacity) = 1
)
SELECT serial_number, count(DISTINCT model) AS model_count, count(DISTINCT capacity) AS capacity_count,
    usual_model, usual_capacity, count(*) FILTER (model <> usual_model OR capacity <> usual_capacity) AS odd_rows
FROM named LEFT JOIN models USING (serial_number) LEFT JOIN capacities USING (serial_number)
GROUP BY ALL HAVING model_count > 1 OR capacity_count > 1
