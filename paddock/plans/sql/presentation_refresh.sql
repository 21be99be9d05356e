SELECT 'race_results' AS table_name, count(*) AS row_count FROM race_results
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT race_year, team FROM race_results)
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_results
