SELECT race_year, driver_name, count(*) AS counted_starts, avg(grid - position) AS avg_places_gained
FROM race_results WHERE grid > 0 AND position IS NOT NULL GROUP BY race_year, driver_name
