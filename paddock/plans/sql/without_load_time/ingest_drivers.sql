SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name,
       dob, nationality, 'Ergast API' AS data_source, file_date
FROM drivers WHERE file_date = '2021-04-18'
