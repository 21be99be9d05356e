WITH snapshots AS (  -- values as text, in the alphabetical order of their columns
  SELECT 'circuits' AS table_name, circuitId AS id, file_date,
         ['altitude', 'circuit_id', 'circuit_ref', 'country', 'latitude', 'location', 'longitude', 'name'] AS names,
         [alt::text, circuitId::text, circuitRef, country, lat::text, location, lng::text, name] AS vals
  FROM circuits
  UNION ALL
  SELECT 'races', race_id, r.file_date, ['circuit_id', 'name', 'race_id', 'race_timestamp', 'race_year', 'round'],
         [circuit_id::text, name, race_id::text, race_timestamp::text, race_year::text, round::text] FROM races_p r
  UNION ALL
  SELECT 'constructors', constructorId, file_date, ['constructor_id', 'nationality', 'team'],
         [constructorId::text, nationality, constructorRef] FROM constructors
  UNION ALL
  SELECT 'drivers', driverId, file_date, ['code', 'dob', 'driver_id', 'driver_ref', 'name', 'nationality', 'number'],
         [code, dob::text, driverId::text, driverRef, name.forename || ' ' || name.surname, nationality, number::text] FROM drivers
),
dates AS (
  SELECT table_name, file_date, row_number() OVER (PARTITION BY table_name ORDER BY file_date) AS n
  FROM (SELECT DISTINCT table_name, file_date FROM snapshots)
),
compared AS (
  SELECT *, lag(n) OVER w AS last_n, lag(vals) OVER w AS last_vals
  FROM snapshots JOIN dates USING (table_name, file_date) WINDOW w AS (PARTITION BY table_name, id ORDER BY n)
),
versions AS (
  SELECT *, sum(CASE WHEN last_n = n - 1 AND vals IS NOT DISTINCT FROM last_vals THEN 0 ELSE 1 END)
            OVER (PARTITION BY table_name, id ORDER BY n) AS version
  FROM compared
)
SELECT v.table_name, v.id, CAST(min(v.file_date) AS DATE) AS valid_from,
       CAST(any_value(d.file_date) AS DATE) AS valid_to,
       arg_min(CASE WHEN last_n IS NULL THEN [] ELSE
               [names[i] for i in range(1, len(names) + 1) if vals[i] IS DISTINCT FROM last_vals[i]] END, v.n) AS changed_columns
FROM (SELECT *, max(n) OVER (PARTITION BY table_name, id, version) AS last FROM versions) v
LEFT JOIN dates d ON d.table_name = v.table_name AND d.n = v.last + 1
GROUP BY v.table_name, v.id, v.version
