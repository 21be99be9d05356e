WITH deliveries AS (
  SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS before FROM (
    SELECT file_date FROM results UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM lap_times
    UNION SELECT file_date FROM qualifying UNION SELECT file_date FROM races UNION SELECT file_date FROM drivers)
),
late AS (SELECT file_date, raceId FROM races JOIN deliveries USING (file_date) WHERE "date" <= CAST(before AS DATE)),
counted AS (
  SELECT file_date, 'results' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results) d WHERE d.file_date = f.file_date) AS repeated_rows,
         count(*) FILTER (WHERE resultId IS NULL OR raceId IS NULL) AS null_key_rows,
         (SELECT count(DISTINCT (resultId, raceId)) FROM results d WHERE d.file_date = f.file_date AND NOT (resultId IS NULL OR raceId IS NULL)
          AND EXISTS (SELECT 1 FROM results e WHERE e.resultId = d.resultId AND e.raceId = d.raceId AND e.file_date < d.file_date)) AS redelivered_keys,
         count(*) FILTER (WHERE raceId NOT IN (SELECT raceId FROM races r WHERE r.file_date = f.file_date)) AS unknown_race_rows,
         count(*) FILTER (WHERE driverId NOT IN (SELECT driverId FROM drivers r WHERE r.file_date = f.file_date)) AS unknown_driver_rows,
         count(*) FILTER (WHERE raceId IN (SELECT raceId FROM late r WHERE r.file_date = f.file_date)) AS late_rows
  FROM results f GROUP BY file_date
  UNION ALL
  SELECT file_date, 'pit_stops' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops) d WHERE d.file_date = f.file_date) AS repeated_rows,
         count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL) AS null_key_rows,
         (SELECT count(DISTINCT (raceId, driverId, stop)) FROM pit_stops d WHERE d.file_date = f.file_date AND NOT (raceId IS NULL OR driverId IS NULL OR stop IS NULL)
          AND EXISTS (SELECT 1 FROM pit_stops e WHERE e.raceId = d.raceId AND e.driverId = d.driverId AND e.stop = d.stop AND e.file_date < d.file_date)) AS redelivered_keys,
         count(*) FILTER (WHERE raceId NOT IN (SELECT raceId FROM races r WHERE r.file_date = f.file_date)) AS unknown_race_rows,
         count(*) FILTER (WHERE driverId NOT IN (SELECT driverId FROM drivers r WHERE r.file_date = f.file_date)) AS unknown_driver_rows,
         count(*) FILTER (WHERE raceId IN (SELECT raceId FROM late r WHERE r.file_date = f.file_date)) AS late_rows
  FROM pit_stops f GROUP BY file_date
  UNION ALL
  SELECT file_date, 'lap_times' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times) d WHERE d.file_date = f.file_date) AS repeated_rows,
         count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL) AS null_key_rows,
         (SELECT count(DISTINCT (raceId, driverId, lap)) FROM lap_times d WHERE d.file_date = f.file_date AND NOT (raceId IS NULL OR driverId IS NULL OR lap IS NULL)
          AND EXISTS (SELECT 1 FROM lap_times e WHERE e.raceId = d.raceId AND e.driverId = d.driverId AND e.lap = d.lap AND e.file_date < d.file_date)) AS redelivered_keys,
         count(*) FILTER (WHERE raceId NOT IN (SELECT raceId FROM races r WHERE r.file_date = f.file_date)) AS unknown_race_rows,
         count(*) FILTER (WHERE driverId NOT IN (SELECT driverId FROM drivers r WHERE r.file_date = f.file_date)) AS unknown_driver_rows,
         count(*) FILTER (WHERE raceId IN (SELECT raceId FROM late r WHERE r.file_date = f.file_date)) AS late_rows
  FROM lap_times f GROUP BY file_date
  UNION ALL
  SELECT file_date, 'qualifying' AS feed, count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying) d WHERE d.file_date = f.file_date) AS repeated_rows,
         count(*) FILTER (WHERE qualifyId IS NULL OR raceId IS NULL) AS null_key_rows,
         (SELECT count(DISTINCT (qualifyId, raceId)) FROM qualifying d WHERE d.file_date = f.file_date AND NOT (qualifyId IS NULL OR raceId IS NULL)
          AND EXISTS (SELECT 1 FROM qualifying e WHERE e.qualifyId = d.qualifyId AND e.raceId = d.raceId AND e.file_date < d.file_date)) AS redelivered_keys,
         count(*) FILTER (WHERE raceId NOT IN (SELECT raceId FROM races r WHERE r.file_date = f.file_date)) AS unknown_race_rows,
         count(*) FILTER (WHERE driverId NOT IN (SELECT driverId FROM drivers r WHERE r.file_date = f.file_date)) AS unknown_driver_rows,
         count(*) FILTER (WHERE raceId IN (SELECT raceId FROM late r WHERE r.file_date = f.file_date)) AS late_rows
  FROM qualifying f GROUP BY file_date
)
SELECT d.file_date, f.feed, coalesce(row_count, 0), coalesce(repeated_rows, 0), coalesce(null_key_rows, 0), coalesce(redelivered_keys, 0),
       coalesce(unknown_race_rows, 0), coalesce(unknown_driver_rows, 0), coalesce(late_rows, 0)
FROM deliveries d CROSS JOIN (SELECT unnest(['results', 'pit_stops', 'lap_times', 'qualifying']) AS feed) f
LEFT JOIN counted c ON c.file_date = d.file_date AND c.feed = f.feed
