SELECT n.name AS driver_name, CAST(2020 AS INTEGER) AS race_year,
       CAST(sum(rr.points) AS DOUBLE) AS total_points, count(DISTINCT rr.race_name) AS distinct_races
FROM (SELECT name FROM drivers_p WHERE file_date = '2021-04-18' AND driver_id = 1) n
LEFT JOIN race_results rr ON rr.driver_name = n.name AND rr.race_year = 2020
GROUP BY n.name
