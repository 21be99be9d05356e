SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calculated_results
WHERE driver_name IN (
  SELECT driver_name FROM (
    SELECT driver_name, rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) AS r
    FROM calculated_results GROUP BY driver_name HAVING count(*) >= 50) WHERE r <= 10)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC
