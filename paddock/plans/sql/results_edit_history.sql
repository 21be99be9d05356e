WITH after_load AS (
  SELECT version, points, position FROM (
    SELECT version, points, position, v, max(v) OVER (PARTITION BY version, result_id, race_id) AS last_v
    FROM results_batches JOIN range(1, 4) AS r(version) ON v <= version
    WHERE result_id IS NOT NULL AND race_id IS NOT NULL)
  WHERE v = last_v
  UNION ALL
  SELECT version, points, position FROM results_batches JOIN range(1, 4) AS r(version) ON v <= version
  WHERE result_id IS NULL OR race_id IS NULL
),
loads AS (
  SELECT v AS version, count(*) FILTER (WHERE known) AS updated, count(*) FILTER (WHERE NOT known) AS inserted FROM (
    SELECT v, coalesce(result_id IS NOT NULL AND race_id IS NOT NULL
                       AND min(v) OVER (PARTITION BY result_id, race_id) < v, false) AS known FROM results_batches)
  GROUP BY v
),
loaded AS (SELECT points, position FROM after_load WHERE version = 3),
states AS (
  SELECT version, points FROM after_load
  UNION ALL SELECT 4, CASE WHEN position <= 10 THEN 11 - position ELSE points END FROM loaded
  UNION ALL SELECT 5, CASE WHEN position <= 10 THEN 21 - position ELSE points END FROM loaded
  UNION ALL SELECT 6, CASE WHEN position <= 10 THEN 21 - position ELSE points END FROM loaded WHERE position <= 10 OR position IS NULL
  UNION ALL SELECT 7, CASE WHEN position = 10 THEN 11 ELSE points END FROM loaded WHERE position = 10 OR position IS NULL
  UNION ALL SELECT 8, points FROM loaded
),
changed AS (
  SELECT version, 'load' AS operation, inserted, updated, 0 AS deleted FROM loads
  UNION ALL SELECT unnest([4, 5]), 'update', 0, count(*), 0 FROM loaded WHERE position <= 10
  UNION ALL SELECT 6, 'delete', 0, 0, count(*) FROM loaded WHERE position > 10
  UNION ALL SELECT 7, 'delete', 0, 0, count(*) FROM loaded WHERE position < 10
  UNION ALL SELECT 8, 'restore', count(*) FILTER (WHERE position <> 10),
                   count(*) FILTER (WHERE position = 10 AND points IS DISTINCT FROM 11), 0 FROM loaded
)
SELECT c.version, any_value(operation), any_value(inserted), any_value(updated), any_value(deleted),
       count(*) AS row_count, CAST(sum(points) AS DOUBLE) AS total_points
FROM changed c JOIN states s ON s.version = c.version GROUP BY c.version
