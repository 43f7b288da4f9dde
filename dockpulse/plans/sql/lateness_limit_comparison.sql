WITH delays AS (
    SELECT 'station' AS topic, epoch_us(received_at) - epoch_us(event_time) AS micros,
        occupancy_rate < 10 AS low
    FROM $decoded_stations
    UNION ALL
    SELECT 'weather', epoch_us(received_at) - epoch_us(weather_time), false FROM $decoded_weather
)
SELECT topic, limit_seconds, count(*) AS messages,
    count(*) FILTER (micros > limit_seconds * 1e6) AS refused,
    count(*) FILTER (micros > limit_seconds * 1e6 AND low) AS refused_low
FROM delays, unnest([60, 300, 600, 1800, 3600]) AS limits(limit_seconds)
WHERE micros >= 0
GROUP BY topic, limit_seconds
