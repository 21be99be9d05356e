SELECT race_id, race_year, round, name FROM races_p
WHERE file_date = '2021-04-18'
  AND (race_year BETWEEN 1990 AND 1995 OR race_year BETWEEN 2010 AND 2012 OR race_year IN (2019, 2021))
  AND round >= 5
