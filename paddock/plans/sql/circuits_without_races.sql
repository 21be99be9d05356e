SELECT circuit_id, circuit_ref, name, location, country FROM circuits_p c
WHERE file_date = '2021-04-18'
  AND NOT EXISTS (SELECT 1 FROM races_p r WHERE r.file_date = '2021-04-18' AND r.race_year = 2020
                  AND r.circuit_id = c.circuit_id)
