SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality, grid, fastest_lap, team, race_time, points, position, file_date FROM race_results WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = '2021-04-18')
