WITH b AS (SELECT * FROM results WHERE file_date = '2021-04-18')
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       CASE WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL THEN 'null_key'
            WHEN raceId NOT IN (SELECT raceId FROM races WHERE file_date = '2021-04-18') THEN 'unknown_race'
            WHEN driverId NOT IN (SELECT driverId FROM drivers WHERE file_date = '2021-04-18') THEN 'unknown_driver'
            WHEN constructorId IS NULL
                 OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE file_date = '2021-04-18')
                 THEN 'unknown_constructor' END AS reason,
       '2021-04-18' AS file_date
FROM b
WHERE resultId IS NULL OR raceId IS NULL OR driverId IS NULL
   OR raceId NOT IN (SELECT raceId FROM races WHERE file_date = '2021-04-18')
   OR driverId NOT IN (SELECT driverId FROM drivers WHERE file_date = '2021-04-18')
   OR constructorId IS NULL
   OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE file_date = '2021-04-18')
