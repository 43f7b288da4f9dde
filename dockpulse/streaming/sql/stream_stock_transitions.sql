WITH readings AS (
    SELECT *, occupancy_rate < 10 AS low
    FROM $decoded_stations
    WHERE timely AND station_id IS NOT NULL AND bikes_available IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY station_id, event_time)
)
SELECT station_id, event_time, if(low, 'raised', 'cleared') AS change, occupancy_rate
FROM readings
QUALIFY low <> lag(low, 1, false) OVER (PARTITION BY station_id ORDER BY event_time)
