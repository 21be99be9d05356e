SELECT race_id, race_year, driver_name, team, points, position FROM race_results WHERE race_year = 2020
