WITH units AS (
    SELECT serial_number, day, model,
        ln(1 + coalesce(max(smart_5_raw) FILTER (smart_5_raw >= 0), 0)::DOUBLE) AS x,
        ln(1 + coalesce(max(smart_197_raw) FILTER (smart_197_raw >= 0), 0)::DOUBLE) AS y,
        ln(1 + (max(smart_194_raw) FILTER (smart_194_raw >= 0))::DOUBLE) AS z
    FROM usable WHERE model IS NOT NULL GROUP BY serial_number, day, model HAVING z IS NOT NULL
),
baselines AS (
    SELECT model, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
        var_pop(x) + 0.01 AS xx, var_pop(y) + 0.01 AS yy, var_pop(z) + 0.01 AS zz,
        covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz
    FROM units WHERE day < DATE '2020-01-01' GROUP BY model HAVING count(*) >= 100
),
-- The inverse of the covariance is its matrix of cofactors over its determinant.
scores AS (
    SELECT serial_number, day, model, x - mx AS a, y - my AS b, z - mz AS c,
        (a * a * (yy * zz - yz * yz) + b * b * (xx * zz - xz * xz) + c * c * (xx * yy - xy * xy)
            + 2 * a * b * (xz * yz - xy * zz) + 2 * a * c * (xy * yz - xz * yy) + 2 * b * c * (xy * xz - xx * yz))
        / (xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz)) AS score
    FROM units JOIN baselines USING (model) WHERE day >= DATE '2020-01-01'
)
SELECT serial_number, day, model, score FROM scores WHERE score > 16.27
