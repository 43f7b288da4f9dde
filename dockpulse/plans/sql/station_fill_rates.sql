SELECT message_id, station_id, event_time,
    CASE WHEN docks > 0 THEN 'sum' WHEN bike_racks > 0 THEN 'racks' ELSE 'default' END
        AS capacity_source,
    capacity, occupancy_rate, coalesce(occupancy_rate < 10, false) AS low_stock
FROM $decoded_stations
WHERE event_time IS NOT NULL
