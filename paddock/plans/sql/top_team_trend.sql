SELECT race_year, team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calculated_results
WHERE team_name IN (
  SELECT team_name FROM (
    SELECT team_name, rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) AS r
    FROM calculated_results GROUP BY team_name HAVING count(*) >= 100) WHERE r <= 10)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC
