WITH held AS (
  SELECT 'drivers' AS table_name, driver_id FROM drivers_p WHERE file_date = '2021-04-18'
  UNION ALL SELECT 'results', driver_id FROM processed_results
  UNION ALL SELECT 'pit_stops', driverId FROM pit_stops
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, stop)
  UNION ALL SELECT 'lap_times', driverId FROM lap_times
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, lap)
  UNION ALL SELECT 'qualifying', driverId FROM qualifying
    QUALIFY file_date = max(file_date) OVER (PARTITION BY qualifyId, raceId)
  UNION ALL SELECT 'race_results', p.driver_id FROM processed_results p
    JOIN races_p r ON r.race_id = p.race_id AND r.file_date = '2021-04-18'
    JOIN circuits_p c ON c.circuit_id = r.circuit_id AND c.file_date = '2021-04-18'
    JOIN drivers_p d ON d.driver_id = p.driver_id AND d.file_date = '2021-04-18'
    JOIN constructors_p k ON k.constructor_id = p.constructor_id AND k.file_date = '2021-04-18'
)
SELECT table_name, count(*) FILTER (WHERE driver_id = 1) AS removed_rows,
       count(*) FILTER (WHERE driver_id IS DISTINCT FROM 1) AS remaining_rows
FROM held GROUP BY table_name
