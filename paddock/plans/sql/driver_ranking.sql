SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points,
       CAST(rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) AS INTEGER) AS driver_rank
FROM calculated_results GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
