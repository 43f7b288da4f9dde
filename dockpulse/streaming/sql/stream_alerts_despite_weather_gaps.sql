SELECT s.message_id, w.message_id AS weather_message_id, s.station_id, s.event_time,
    s.occupancy_rate, w.temp, w.rain
FROM $decoded_stations s
LEFT JOIN (SELECT * FROM $decoded_weather WHERE timely) w USING (bucket)
WHERE s.timely AND s.occupancy_rate < 10
