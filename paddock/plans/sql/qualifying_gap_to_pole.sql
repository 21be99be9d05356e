WITH q AS (SELECT DISTINCT ON (qualifyId) * FROM qualifying),
p AS (
  SELECT qualifyId, raceId, driverId,
    [CASE WHEN q1 ~ '^[0-9]+:[0-9]{2}\.[0-9]{3}$' THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
          + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
     CASE WHEN q2 ~ '^[0-9]+:[0-9]{2}\.[0-9]{3}$' THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
          + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
     CASE WHEN q3 ~ '^[0-9]+:[0-9]{2}\.[0-9]{3}$' THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
          + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END] AS ms
  FROM q),
b AS (SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
             list_min(list_filter(ms, lambda x: x IS NOT NULL)) AS best_ms FROM p)
SELECT race_id, driver_id, qualify_id, best_ms, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms
FROM b
