-- Every pair of a station and a weather message that share a quarter hour.
SELECT s.station_id, s.name, s.bikes_available, s.bike_racks, s.free_racks, s.capacity,
    s.occupancy_rate, w.temp, w.rain, s.event_time,
    s.timely AND w.timely AS timely,
    greatest(s.received_at, w.received_at) AS completed_at
FROM $decoded_stations s
JOIN $decoded_weather w USING (bucket)
