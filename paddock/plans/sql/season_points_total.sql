SELECT CAST(2020 AS INTEGER) AS race_year, CAST(sum(points) AS DOUBLE) AS total_points
FROM race_results WHERE race_year = 2020
