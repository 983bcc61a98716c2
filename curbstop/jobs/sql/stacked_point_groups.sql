-- Every row without a lesser neighbour spreads its id; the least id to arrive wins.
-- uses: layer_load
WITH RECURSIVE points AS MATERIALIZED (
    SELECT object_id, service_id, x, y FROM layer_load
    WHERE status IS DISTINCT FROM 2 AND x <> 0 AND y <> 0 AND isfinite(x) AND isfinite(y)
), steps AS MATERIALIZED (
    SELECT a.object_id, b.object_id AS next
    FROM points a JOIN points b ON b.x BETWEEN a.x - 4 AND a.x + 4
    WHERE a.object_id <> b.object_id AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 3.2808::DOUBLE
), reached (origin, object_id) AS (
    SELECT object_id, object_id FROM steps GROUP BY object_id HAVING min(next) > object_id
    UNION
    SELECT origin, next FROM reached JOIN steps USING (object_id) WHERE next > origin
)
SELECT object_id, service_id, group_id, count(*) OVER heap AS group_size,
    count(DISTINCT service_id) OVER heap AS n_services
FROM points JOIN (SELECT object_id, min(origin) AS group_id FROM reached GROUP BY object_id) USING (object_id)
WINDOW heap AS (PARTITION BY group_id)
