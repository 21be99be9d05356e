WITH g AS (
  SELECT l.race_id,
         count(*) FILTER (WHERE l.lap > 1 AND p.position IS NOT NULL AND l.position < p.position) AS gains,
         count(DISTINCT l.driver_id) AS cars
  FROM laps_distinct l
  LEFT JOIN laps_distinct p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
  GROUP BY l.race_id)
SELECT c.circuit_id, c.name AS circuit_name, count(*) AS races, sum(g.gains) / sum(g.cars) AS gains_per_car
FROM g
JOIN (SELECT * FROM races_p WHERE file_date = '2021-04-18') r ON r.race_id = g.race_id
JOIN (SELECT * FROM circuits_p WHERE file_date = '2021-04-18') c ON c.circuit_id = r.circuit_id
GROUP BY c.circuit_id, c.name
