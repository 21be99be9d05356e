WITH state AS (
  SELECT * EXCLUDE (v, last_v) FROM (
    SELECT *, max(v) OVER (PARTITION BY result_id, race_id) AS last_v
    FROM results_batches WHERE v <= 2 AND result_id IS NOT NULL AND race_id IS NOT NULL)
  WHERE v = last_v
  UNION ALL
  SELECT * EXCLUDE (v) FROM results_batches WHERE v <= 2 AND (result_id IS NULL OR race_id IS NULL))
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text,
       position_order, points, laps, "time", milliseconds, fastest_lap, "rank", fastest_lap_time,
       fastest_lap_speed, 'Ergast API' AS data_source, file_date
FROM state
