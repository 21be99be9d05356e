SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calculated_results WHERE race_year BETWEEN 2011 AND 2020
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
