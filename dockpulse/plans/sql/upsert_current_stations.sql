SELECT station_id, name, bikes_available, bike_racks, free_racks, event_time, source
FROM (
    SELECT *, 'archive' AS source FROM station_status
    UNION ALL BY NAME
    SELECT *, message_id AS id, 'topic' AS source
    FROM $decoded_stations WHERE event_time <= received_at
)
WHERE station_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id ORDER BY event_time DESC, source = 'topic' DESC, id DESC
)
