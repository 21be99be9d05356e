SELECT r.race_year, k.team, count(*) AS laps, avg(l.milliseconds) AS mean_lap_ms
FROM laps_distinct l
JOIN (SELECT race_id, driver_id, constructor_id FROM processed_results
      WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                                 ORDER BY result_id NULLS LAST, constructor_id NULLS LAST, milliseconds NULLS LAST) = 1) c
  ON c.race_id = l.race_id AND c.driver_id = l.driver_id
JOIN (SELECT * FROM races_p WHERE file_date = '2021-04-18') r ON r.race_id = l.race_id
JOIN (SELECT * FROM constructors_p WHERE file_date = '2021-04-18') k ON k.constructor_id = c.constructor_id
WHERE l.milliseconds IS NOT NULL
GROUP BY r.race_year, k.team
