SELECT result_id, race_id, driver_id, position, points, file_date FROM processed_results
WHERE race_id IS NULL OR race_id NOT IN (SELECT raceId FROM results WHERE file_date = '2021-04-18' AND raceId IS NOT NULL)
