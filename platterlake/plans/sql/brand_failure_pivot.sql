WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE AS month
    FROM parsed
)
SELECT month,
    count(*) FILTER (brand = 'Crucial') AS crucial,
    count(*) FILTER (brand = 'Dell BOSS') AS dell_boss,
    count(*) FILTER (brand = 'HGST') AS hgst,
    count(*) FILTER (brand = 'Seagate') AS seagate,
    count(*) FILTER (brand = 'Toshiba') AS toshiba,
    count(*) FILTER (brand = 'Western Digital') AS western_digital,
    count(*) FILTER (brand = 'Others') AS others,
    count(brand) AS total
FROM months LEFT JOIN (SELECT day, brand FROM parsed WHERE failed) ON date_trunc('month', day) = month
GROUP BY month
