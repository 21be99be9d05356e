SELECT race_year, driver_name, race_id, race_date, points,
       sum(coalesce(points, 0)) OVER (PARTITION BY race_year, driver_name ORDER BY race_date, race_id
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM race_results WHERE race_date IS NOT NULL AND driver_name IS NOT NULL
