SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
       count(DISTINCT driver_name) AS distinct_drivers
FROM race_results GROUP BY race_year, team
