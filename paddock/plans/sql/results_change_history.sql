SELECT CAST(v AS BIGINT) AS version,
       CAST(CASE v WHEN 1 THEN TIMESTAMP '2021-03-21 00:00:00' WHEN 2 THEN TIMESTAMP '2021-03-28 00:00:00'
            ELSE TIMESTAMP '2021-04-18 00:00:00' END AS TIMESTAMP) AS committed_at,
       count(*) FILTER (WHERE NOT seen) AS inserted, count(*) FILTER (WHERE seen) AS updated,
       CAST(0 AS BIGINT) AS deleted
FROM (SELECT b.v, (b.result_id IS NOT NULL AND b.race_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM results_batches e WHERE e.result_id = b.result_id AND e.race_id = b.race_id AND e.v < b.v)) AS seen
      FROM results_batches b)
GROUP BY v ORDER BY v
