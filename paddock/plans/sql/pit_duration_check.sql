WITH s AS (SELECT DISTINCT ON (raceId, driverId, stop) *, trim(duration) AS d FROM pit_stops),
p AS (
  SELECT *, CASE
    WHEN d ~ '^[0-9]+\.[0-9]{3}$' THEN CAST(replace(d, '.', '') AS BIGINT)
    WHEN d ~ '^[0-9]+:[0-9]{2}\.[0-9]{3}$' THEN CAST(split_part(d, ':', 1) AS BIGINT) * 60000
         + CAST(replace(split_part(d, ':', 2), '.', '') AS BIGINT)
  END AS parsed_ms FROM s)
SELECT raceId AS race_id, driverId AS driver_id, stop, duration, parsed_ms,
       parsed_ms = milliseconds AS agrees
FROM p
