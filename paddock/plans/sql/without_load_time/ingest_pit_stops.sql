SELECT raceId AS race_id, driverId AS driver_id, stop, lap, "time", duration, milliseconds,
       'Ergast API' AS data_source, file_date
FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS last_d FROM pit_stops)
WHERE file_date = last_d OR raceId IS NULL OR driverId IS NULL OR stop IS NULL
