SELECT c.circuit_id, c.name AS circuit_name, k.constructor_id, k.team
FROM (SELECT * FROM circuits_p WHERE file_date = '2021-04-18') c
CROSS JOIN (SELECT * FROM constructors_p WHERE file_date = '2021-04-18') k
