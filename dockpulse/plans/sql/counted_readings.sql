-- The newest history row with a number of bikes, per station and instant.
SELECT * FROM $dated_history
WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY station_id, event_time)
