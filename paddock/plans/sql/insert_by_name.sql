SELECT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname,
       CAST(file_date AS DATE) AS created_date, CAST(NULL AS DATE) AS updated_date
FROM drivers WHERE file_date IN ('2021-03-21', '2021-03-28')
