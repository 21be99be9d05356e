SELECT raceId AS race_id, driverId AS driver_id, lap, position, "time", milliseconds,
       'Ergast API' AS data_source, file_date
FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS last_d FROM lap_times)
WHERE file_date = last_d OR raceId IS NULL OR driverId IS NULL OR lap IS NULL
