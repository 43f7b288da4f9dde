SELECT station_id, to_timestamp(bucket * 900) AS window_start, count(*) AS messages,
    count(*) FILTER (occupancy_rate < 10) AS low_messages, avg(occupancy_rate) AS avg_occupancy,
    min(bikes_available) AS min_bikes,
    last(bikes_available ORDER BY event_time, message_id) AS last_bikes
FROM $decoded_stations
WHERE timely AND station_id IS NOT NULL AND bikes_available IS NOT NULL
GROUP BY ALL
