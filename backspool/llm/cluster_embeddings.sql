WITH RECURSIVE points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids(n_rounds, cluster, centroid) AS (
    SELECT 0, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS number, point
    FROM points QUALIFY number < 40
    UNION ALL
    SELECT n_rounds + 1, cluster, coalesce(mean, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY axis) AS mean
        FROM (
            SELECT cluster, axis, sum(point[axis]) AS total, count(*) AS n
            FROM (
                SELECT point, min([list_sum(list_transform(point, lambda x, i: (x - centroid[i]) * (x - centroid[i]))),
                    cluster])[2] AS cluster
                FROM points, centroids GROUP BY vec_id, point), range(1, 65) axes(axis)
            GROUP BY ALL)
        GROUP BY cluster) USING (cluster)
    WHERE n_rounds < 5
), assigned AS (
    SELECT vec_id, cluster, centroid,
        list_sum(list_transform(point, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT AS distance
    FROM points, centroids WHERE n_rounds = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
