WITH last AS (SELECT race_id, driver_id, max(lap) AS last_lap FROM laps_distinct GROUP BY ALL),
stops AS (SELECT DISTINCT ON (raceId, driverId, stop) raceId AS race_id, driverId AS driver_id, lap FROM pit_stops),
ends AS (
  SELECT DISTINCT race_id, driver_id, end_lap FROM (
    SELECT s.race_id, s.driver_id, s.lap AS end_lap FROM stops s JOIN last l USING (race_id, driver_id)
    WHERE s.lap <= l.last_lap
    UNION ALL SELECT race_id, driver_id, last_lap FROM last))
SELECT race_id, driver_id, CAST(row_number() OVER w AS INTEGER) AS stint,
       CAST(coalesce(lag(end_lap) OVER w + 1, 1) AS INTEGER) AS first_lap, end_lap AS last_lap,
       CAST(end_lap - coalesce(lag(end_lap) OVER w + 1, 1) + 1 AS INTEGER) AS laps
FROM ends WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY end_lap)
