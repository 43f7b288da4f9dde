WITH floors AS (
    SELECT station_id, hour(utc) AS hour_of_day,
        list_sort(list(bikes_available))[(count(*) + 9) // 10] AS usual_floor
    FROM $dated_history
    WHERE bikes_available IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT message_id, s.station_id, event_time, bikes_available, usual_floor
FROM $decoded_stations s
JOIN floors f ON f.station_id = s.station_id AND f.hour_of_day = s.epoch_second // 3600 % 24
WHERE timely AND bikes_available < usual_floor
