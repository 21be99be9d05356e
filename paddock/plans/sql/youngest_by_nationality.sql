SELECT driver_id, name, nationality, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM drivers_p WHERE file_date = '2021-04-18'
