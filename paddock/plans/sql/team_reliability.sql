SELECT race_year, team, count(*) AS starts, count(*) FILTER (WHERE position IS NULL) AS unclassified,
       count(*) FILTER (WHERE position IS NULL) / count(*) AS unclassified_share
FROM race_results GROUP BY race_year, team
