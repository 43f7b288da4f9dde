-- The newest history row with a rate, per station and instant.
SELECT * FROM $dated_history
WHERE station_id IS NOT NULL AND occupancy_rate IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY station_id, event_time)
