SELECT race_year, round, race_id, name FROM races_p WHERE file_date = '2021-04-18'
ORDER BY race_year ASC NULLS FIRST, round DESC NULLS LAST, race_id ASC
