SELECT c.circuit_id, c.name AS circuit_name, count(DISTINCT p.race_id) AS races_held,
       count(DISTINCT p.driver_id) FILTER (WHERE p.position = 1) AS distinct_winners
FROM processed_results p
JOIN (SELECT * FROM races_p WHERE file_date = '2021-04-18') r ON r.race_id = p.race_id
JOIN (SELECT * FROM circuits_p WHERE file_date = '2021-04-18') c ON c.circuit_id = r.circuit_id
GROUP BY c.circuit_id, c.name
