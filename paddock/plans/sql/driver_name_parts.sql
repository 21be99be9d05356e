SELECT driver_id, name, string_split(name, ' ')[1] AS first_part,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS second_part
FROM drivers_p WHERE file_date = '2021-04-18'
