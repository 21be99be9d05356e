SELECT l.race_id, l.driver_id,
       max(l.position) FILTER (WHERE l.lap = 1) AS first_lap_position,
       max(l.lap) AS last_lap,
       arg_max(l.position, l.lap) AS last_position,
       count(*) FILTER (WHERE l.lap > 1 AND p.position IS NOT NULL AND l.position < p.position) AS laps_gaining
FROM laps_distinct l
LEFT JOIN laps_distinct p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
GROUP BY l.race_id, l.driver_id
