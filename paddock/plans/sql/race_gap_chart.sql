WITH timed AS (
  SELECT race_id, driver_id, lap, coalesce(milliseconds,
         CASE WHEN "time" ~ '^[0-9]+:[0-9]{2}\.[0-9]{3}$' THEN CAST(split_part("time", ':', 1) AS BIGINT) * 60000
              + CAST(replace(split_part("time", ':', 2), '.', '') AS BIGINT) END) AS ms
  FROM laps_distinct
),
elapsed AS (
  SELECT a.race_id, a.driver_id, a.lap,
         CASE WHEN count(*) FILTER (WHERE b.ms IS NOT NULL) = a.lap THEN CAST(sum(b.ms) AS BIGINT) END AS ms
  FROM timed a JOIN timed b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap BETWEEN 1 AND a.lap
  GROUP BY a.race_id, a.driver_id, a.lap
)
SELECT race_id, driver_id, lap, ms AS elapsed_ms, ms - min(ms) OVER (PARTITION BY race_id, lap) AS gap_to_leader_ms,
       ms - (SELECT max(b.ms) FROM elapsed b WHERE b.race_id = a.race_id AND b.lap = a.lap AND b.ms < a.ms) AS gap_ahead_ms
FROM elapsed a
