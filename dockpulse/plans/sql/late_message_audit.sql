WITH arrivals AS (
    SELECT 'station' AS topic, message_id, received_at, epoch_second
    FROM $decoded_stations WHERE event_time <= received_at
    UNION ALL
    SELECT 'weather', message_id, received_at, epoch_second
    FROM $decoded_weather WHERE weather_time <= received_at
), progress AS (
    SELECT *,
        max(epoch_second) FILTER (topic = 'station') OVER earlier AS stations,
        max(epoch_second) FILTER (topic = 'weather') OVER earlier AS weather
    FROM arrivals
    WINDOW earlier AS (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, message_id, to_timestamp(epoch_second) AS message_time,
    to_timestamp(least(stations, weather) - 600) AS limit_time,
    least(stations, weather) - 600 - epoch_second AS seconds_behind
FROM progress
WHERE epoch_second < stations - 600 AND epoch_second < weather - 600
