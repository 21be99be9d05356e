WITH stored AS (
  SELECT n, race_year, driver_name, driver_nationality, points, position FROM (
    SELECT *, max(v) OVER (PARTITION BY n, race_id, driver_name) AS last_v FROM rr_batches JOIN range(1, 4) AS r(n) ON v <= n
    WHERE driver_name IS NOT NULL)
  WHERE v = last_v
  UNION ALL
  SELECT n, race_year, driver_name, driver_nationality, points, position FROM rr_batches JOIN range(1, 4) AS r(n) ON v <= n
  WHERE driver_name IS NULL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY n, race_year ORDER BY points DESC NULLS LAST, wins DESC) AS INTEGER) AS place
  FROM (SELECT n, race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS points,
               count(*) FILTER (WHERE position = 1) AS wins FROM stored GROUP BY ALL)
)
SELECT CASE coalesce(a.n, b.n + 1) WHEN 2 THEN '2021-03-28' ELSE '2021-04-18' END AS file_date,
       coalesce(a.race_year, b.race_year), coalesce(a.driver_name, b.driver_name), coalesce(a.driver_nationality, b.driver_nationality),
       b.points, a.points, b.wins, a.wins, b.place, a.place
FROM (SELECT * FROM ranked WHERE n > 1) a FULL JOIN (SELECT * FROM ranked WHERE n < 3) b
  ON b.n = a.n - 1 AND b.race_year = a.race_year AND b.driver_name IS NOT DISTINCT FROM a.driver_name
  AND b.driver_nationality IS NOT DISTINCT FROM a.driver_nationality
WHERE (a.points, a.wins, a.place) IS DISTINCT FROM (b.points, b.wins, b.place)
