SELECT c.circuit_id, c.name AS circuit_name, c.location, c.country, r.race_id, r.name AS race_name, r.round
FROM (SELECT * FROM circuits_p WHERE file_date = '2021-04-18') c
FULL JOIN (SELECT * FROM races_p WHERE file_date = '2021-04-18' AND race_year = 2020) r ON r.circuit_id = c.circuit_id
