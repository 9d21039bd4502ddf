WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
centroids(step, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('2:' || vec_id) NULLS LAST, vector)::INT - 1 AS cluster, vector
    FROM vectors QUALIFY cluster < 40
    UNION ALL
    SELECT step + 1, cluster, coalesce(mean, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(floor(total / size)::BIGINT ORDER BY component) AS mean
        FROM (
            SELECT cluster, component, sum(vector[component]) AS total, count(*) AS size
            FROM (
                SELECT cluster, vector FROM vectors, centroids
                QUALIFY row_number() OVER (PARTITION BY row_id
                    ORDER BY list_distance(vector::DOUBLE[], centroid::DOUBLE[]), cluster) = 1
            ), range(1, 65) components(component)
            GROUP BY ALL
        ) GROUP BY ALL
    ) USING (cluster)
    WHERE step < 5
),
assigned AS (
    SELECT vec_id, cluster, centroid,
        list_sum(list_transform(list_zip(vector, centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS distance
    FROM vectors, centroids WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance::BIGINT AS distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia, sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
