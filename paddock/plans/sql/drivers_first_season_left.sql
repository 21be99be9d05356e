SELECT a.driver_name, a.driver_nationality AS driver_nationality_a, a.total_points AS total_points_a,
       a.wins AS wins_a, a."rank" AS rank_a, b.driver_nationality AS driver_nationality_b,
       b.total_points AS total_points_b, b.wins AS wins_b, b."rank" AS rank_b
FROM (SELECT * FROM driver_standings WHERE race_year = 2019) a
LEFT JOIN (SELECT * FROM driver_standings WHERE race_year = 2020) b ON a.driver_name = b.driver_name
