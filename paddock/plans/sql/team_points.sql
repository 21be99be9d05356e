SELECT team, CAST(sum(points) AS DOUBLE) AS total_points FROM race_results GROUP BY team
