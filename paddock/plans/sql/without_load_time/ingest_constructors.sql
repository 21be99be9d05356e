SELECT constructorId AS constructor_id, constructorRef AS team, nationality, 'Ergast API' AS data_source, file_date
FROM constructors WHERE file_date = '2021-04-18'
