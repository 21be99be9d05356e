-- Shared definitions: the processed tables and race_results after all three
-- deliveries, stated directly over the delivered feed tables.
results_batches AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, "time", milliseconds,
         fastestLap AS fastest_lap, "rank", fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date,
         CASE file_date WHEN '2021-03-21' THEN 1 WHEN '2021-03-28' THEN 2 WHEN '2021-04-18' THEN 3 END AS v
  FROM results
  WHERE file_date IN ('2021-03-21', '2021-03-28', '2021-04-18')
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId
                             ORDER BY resultId NULLS LAST, constructorId NULLS LAST, milliseconds NULLS LAST) = 1
),
processed_results AS (
  SELECT * EXCLUDE (v, last_v) FROM (
    SELECT *, max(v) OVER (PARTITION BY result_id, race_id) AS last_v
    FROM results_batches WHERE result_id IS NOT NULL AND race_id IS NOT NULL)
  WHERE v = last_v
  UNION ALL
  SELECT * EXCLUDE (v) FROM results_batches WHERE result_id IS NULL OR race_id IS NULL
),
races_p AS (
  SELECT raceId AS race_id, "year" AS race_year, round, circuitId AS circuit_id, name, "date",
         CASE WHEN "time" ~ '^[0-9]{2}:[0-9]{2}:[0-9]{2}$'
              THEN try_strptime(strftime("date", '%Y-%m-%d') || ' ' || "time", '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
         file_date
  FROM races
),
circuits_p AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, file_date FROM circuits
),
drivers_p AS (
  SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name, number, dob,
         nationality, file_date FROM drivers
),
constructors_p AS (
  SELECT constructorId AS constructor_id, constructorRef AS team, file_date FROM constructors
),
rr_batches AS (
  SELECT b.race_id, r.race_year, r.name AS race_name, r.race_timestamp AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, b.grid, b.fastest_lap, k.team, b."time" AS race_time,
         b.points, b.position, b.file_date, b.v
  FROM results_batches b
  JOIN races_p r ON r.race_id = b.race_id AND r.file_date = b.file_date
  JOIN circuits_p c ON c.circuit_id = r.circuit_id AND c.file_date = b.file_date
  JOIN drivers_p d ON d.driver_id = b.driver_id AND d.file_date = b.file_date
  JOIN constructors_p k ON k.constructor_id = b.constructor_id AND k.file_date = b.file_date
),
race_results AS (
  SELECT * EXCLUDE (v, last_v) FROM (
    SELECT *, max(v) OVER (PARTITION BY race_id, driver_name) AS last_v
    FROM rr_batches WHERE driver_name IS NOT NULL)
  WHERE v = last_v
  UNION ALL
  SELECT * EXCLUDE (v) FROM rr_batches WHERE driver_name IS NULL
),
calculated_results AS (
  SELECT r.race_year, k.team AS team_name, d.name AS driver_name, p.position, p.points,
         11 - p.position AS calculated_points
  FROM processed_results p
  JOIN (SELECT * FROM drivers_p WHERE file_date = '2021-04-18') d ON d.driver_id = p.driver_id
  JOIN (SELECT * FROM constructors_p WHERE file_date = '2021-04-18') k ON k.constructor_id = p.constructor_id
  JOIN (SELECT * FROM races_p WHERE file_date = '2021-04-18') r ON r.race_id = p.race_id
  WHERE p.position <= 10
),
driver_standings AS (
  SELECT race_year, driver_name, driver_nationality, total_points, wins,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS "rank"
  FROM (SELECT race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
               count(*) FILTER (WHERE position = 1) AS wins
        FROM race_results GROUP BY ALL)
),
laps_distinct AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, max(position) AS position,
         max("time") AS "time", max(milliseconds) AS milliseconds
  FROM lap_times GROUP BY ALL
)
,
facts_latest AS (
  SELECT 'pit_stops' AS feed, count(*) AS n FROM (
    SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS last_d FROM pit_stops)
  WHERE file_date = last_d
  UNION ALL
  SELECT 'lap_times', count(*) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS last_d FROM lap_times)
  WHERE file_date = last_d
  UNION ALL
  SELECT 'qualifying', count(*) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY qualifyId, raceId) AS last_d FROM qualifying)
  WHERE file_date = last_d
)
