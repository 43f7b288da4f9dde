WITH weather AS (SELECT * FROM $decoded_weather WHERE bucket IS NOT NULL)
SELECT message_id, station_id, event_time, occupancy_rate,
    coalesce(occupancy_rate < 10, false) AS missed_alert,
    (SELECT min(abs(w.epoch_second - s.epoch_second)) FROM weather w) AS seconds_to_weather
FROM $decoded_stations s
WHERE bucket IS NOT NULL AND bucket NOT IN (SELECT bucket FROM weather)
