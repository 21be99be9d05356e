SELECT count(DISTINCT race_name) AS distinct_races, count(DISTINCT race_id) AS distinct_race_ids,
       count(DISTINCT driver_name) AS distinct_drivers
FROM race_results
