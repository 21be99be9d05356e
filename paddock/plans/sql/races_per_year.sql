SELECT "year" AS race_year, count(*) AS race_count FROM races WHERE file_date = '2021-04-18'
GROUP BY "year" ORDER BY "year" NULLS FIRST
