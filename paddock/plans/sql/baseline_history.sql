SELECT result_id, race_id, driver_id, constructor_id, position, points, file_date,
       CAST(0 AS BIGINT) AS version, 'insert' AS change, TIMESTAMP '2021-03-21 00:00:00' AS committed_at
FROM results_batches WHERE v = 1
