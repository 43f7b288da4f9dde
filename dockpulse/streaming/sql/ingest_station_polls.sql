SELECT poll_id, place_index, station_id, name, bikes_available, bike_racks, free_racks, "timestamp"
FROM $polled_places
