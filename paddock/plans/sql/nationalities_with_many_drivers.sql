SELECT nationality, count(*) AS driver_count FROM drivers_p WHERE file_date = '2021-04-18'
GROUP BY nationality HAVING count(*) > 100 ORDER BY driver_count DESC, nationality NULLS FIRST
