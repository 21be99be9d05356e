WITH r AS (SELECT raceId AS race_id, "year" AS race_year, round, "date" AS race_date
           FROM races WHERE file_date = '2021-04-18'),
d AS (SELECT DISTINCT race_year, race_date FROM r WHERE race_date IS NOT NULL),
g AS (SELECT race_year, race_date,
             CAST(race_date - lag(race_date) OVER (PARTITION BY race_year ORDER BY race_date) AS INTEGER)
               AS days_since_previous FROM d)
SELECT r.race_id, r.race_year, r.round, r.race_date, g.days_since_previous
FROM r LEFT JOIN g ON g.race_year IS NOT DISTINCT FROM r.race_year AND g.race_date = r.race_date
