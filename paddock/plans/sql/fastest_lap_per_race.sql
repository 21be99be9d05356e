SELECT race_id, driver_id, lap, milliseconds, "time" FROM laps_distinct
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)
