SELECT circuit_id, circuit_ref, name, location, country FROM circuits_p
WHERE file_date = '2021-04-18'
  AND circuit_id IN (SELECT circuit_id FROM races_p WHERE file_date = '2021-04-18' AND race_year = 2020)
