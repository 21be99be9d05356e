SELECT race_year, driver_name, total_points, number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS driver_rank
FROM (SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
             count(DISTINCT race_name) AS number_of_races
      FROM race_results GROUP BY race_year, driver_name)
