WITH units AS (
    SELECT model, datacenter, bool_or(failed) AS failed FROM usable
    WHERE model IS NOT NULL AND datacenter IS NOT NULL GROUP BY serial_number, day, model, datacenter
),
rates AS (SELECT model, avg(failed::INT) AS rate FROM units GROUP BY model)
SELECT datacenter, count(*) AS days_observed, count(*) FILTER (failed) AS failures, sum(rate) AS expected,
    failures / nullif(expected, 0) AS ratio
FROM units JOIN rates USING (model) GROUP BY datacenter
