SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, 'Ergast API' AS data_source, file_date
FROM circuits WHERE file_date = '2021-04-18'
