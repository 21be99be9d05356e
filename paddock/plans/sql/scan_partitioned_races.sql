SELECT race_id, race_year, round, circuit_id, name, race_timestamp, 'Ergast API' AS data_source, file_date
FROM races_p WHERE file_date = '2021-04-18' AND race_year = 2020
