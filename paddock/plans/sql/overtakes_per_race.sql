SELECT l.race_id,
       count(*) FILTER (WHERE l.lap > 1 AND p.position IS NOT NULL AND l.position < p.position) AS position_gains,
       count(DISTINCT l.driver_id) AS cars
FROM laps_distinct l
LEFT JOIN laps_distinct p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
GROUP BY l.race_id
