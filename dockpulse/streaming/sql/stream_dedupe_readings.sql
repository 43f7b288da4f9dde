SELECT DISTINCT station_id, name, bikes_available, bike_racks, free_racks, event_time
FROM $decoded_stations
WHERE timely
