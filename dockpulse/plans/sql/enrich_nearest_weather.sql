SELECT s.message_id, s.station_id, s.event_time, s.occupancy_rate, w.weather_time, w.temp, w.rain
FROM $decoded_stations s
LEFT JOIN $decoded_weather w
    ON w.epoch_second BETWEEN s.epoch_second - 1800 AND s.epoch_second + 1800
WHERE s.event_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.message_id
    ORDER BY abs(w.epoch_second - s.epoch_second), w.epoch_second, w.message_id DESC
)
