SELECT raceId AS race_id, "date" AS race_date, strftime("date", '%d-%m-%Y') AS date_text,
       CAST("date" + INTERVAL 1 DAY AS DATE) AS next_day
FROM races WHERE file_date = '2021-04-18'
