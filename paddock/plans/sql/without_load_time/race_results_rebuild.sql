SELECT p.race_id, r.race_year, r.name AS race_name, r.race_timestamp AS race_date, c.location AS circuit_location,
       d.name AS driver_name, d.number AS driver_number, d.nationality AS driver_nationality, p.grid,
       p.fastest_lap, k.team, p."time" AS race_time, p.points, p.position, p.file_date
FROM processed_results p
JOIN (SELECT * FROM races_p WHERE file_date = '2021-04-18') r ON r.race_id = p.race_id
JOIN (SELECT * FROM circuits_p WHERE file_date = '2021-04-18') c ON c.circuit_id = r.circuit_id
JOIN (SELECT * FROM drivers_p WHERE file_date = '2021-04-18') d ON d.driver_id = p.driver_id
JOIN (SELECT * FROM constructors_p WHERE file_date = '2021-04-18') k ON k.constructor_id = p.constructor_id
