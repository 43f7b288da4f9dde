SELECT station_id, event_time, name, bikes_available, bike_racks, free_racks, occupancy_rate,
    avg(temp) OVER reading AS avg_temp, max(rain) OVER reading AS max_rain,
    count(*) OVER reading AS source_rows,
    count(DISTINCT bikes_available) OVER reading > 1 AS conflicting
FROM station_status
WHERE station_id IS NOT NULL
WINDOW reading AS (PARTITION BY station_id, event_time)
QUALIFY id = max(id) OVER reading
