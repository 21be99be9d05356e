SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, number, position, q1, q2, q3,
       'Ergast API' AS data_source, file_date
FROM (SELECT *, max(file_date) OVER (PARTITION BY qualifyId, raceId) AS last_d FROM qualifying)
WHERE file_date = last_d OR qualifyId IS NULL OR raceId IS NULL
