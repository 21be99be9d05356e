SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_stop_ms, max(milliseconds) AS longest_stop_ms
FROM (SELECT DISTINCT ON (raceId, driverId, stop) * FROM pit_stops) GROUP BY raceId, driverId
