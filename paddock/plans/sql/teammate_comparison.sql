WITH cars AS (
  SELECT race_id, driver_id, constructor_id, position, coalesce(points, 0) AS points FROM processed_results
  WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id NULLS LAST) = 1
),
qualified AS (SELECT raceId AS race_id, driverId AS driver_id, min(position) AS place FROM qualifying GROUP BY ALL)
SELECT r.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.position < b.position), count(*) FILTER (WHERE b.position < a.position),
       count(*) FILTER (WHERE qa.place < qb.place), count(*) FILTER (WHERE qb.place < qa.place),
       CAST(sum(a.points) AS DOUBLE), CAST(sum(b.points) AS DOUBLE)
FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
JOIN races_p r ON r.race_id = a.race_id AND r.file_date = '2021-04-18'
LEFT JOIN qualified qa ON qa.race_id = a.race_id AND qa.driver_id = a.driver_id
LEFT JOIN qualified qb ON qb.race_id = b.race_id AND qb.driver_id = b.driver_id
GROUP BY r.race_year, a.constructor_id, a.driver_id, b.driver_id
