SELECT race_id, count(*) AS row_count FROM processed_results GROUP BY race_id ORDER BY race_id DESC NULLS LAST
