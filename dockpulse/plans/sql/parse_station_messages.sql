SELECT message_id, station_id, name, bikes_available, bike_racks, free_racks, event_time, bucket
FROM $decoded_stations
