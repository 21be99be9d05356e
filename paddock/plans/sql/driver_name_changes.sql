WITH n AS (
  SELECT driverId AS driver_id, file_date, name.forename || ' ' || name.surname AS full_name,
         CASE file_date WHEN '2021-03-21' THEN 1 WHEN '2021-03-28' THEN 2 WHEN '2021-04-18' THEN 3 END AS k
  FROM drivers)
SELECT b.driver_id, b.file_date, a.full_name AS old_name, b.full_name AS new_name
FROM n a JOIN n b ON a.driver_id = b.driver_id AND b.k = a.k + 1
WHERE a.full_name IS DISTINCT FROM b.full_name
