WITH messages AS (
    SELECT 'station' AS topic, message_id, received_at, value, body, event_time AS stamped, CASE
        WHEN station_id IS NULL THEN 'no_station_id'
        WHEN (bikes_available >= 0 AND bike_racks >= 0 AND free_racks >= 0) IS NOT TRUE
            THEN 'bad_count'
        WHEN length(name) > 255 THEN 'long_name'
    END AS fault
    FROM $decoded_stations
    UNION ALL
    SELECT 'weather', message_id, received_at, value, body, weather_time,
        CASE WHEN temp IS NULL OR rain IS NULL THEN 'bad_measure' END
    FROM $decoded_weather
)
SELECT topic, message_id,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_an_object'
        WHEN stamped IS NULL THEN 'no_time'
        WHEN stamped > received_at THEN 'future_time'
        ELSE fault
    END AS reason,
    coalesce(octet_length(value), 0)::INT AS value_bytes
FROM messages
WHERE reason IS NOT NULL
