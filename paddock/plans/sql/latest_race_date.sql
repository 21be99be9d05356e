SELECT max("date") AS latest_calendar_date,
       max("date") FILTER (WHERE race_id IN (SELECT race_id FROM processed_results)) AS latest_result_date
FROM races_p WHERE file_date = '2021-04-18'
