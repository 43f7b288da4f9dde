SELECT * EXCLUDE (free_racks) FROM $monitor_stations_stream WHERE occupancy_rate < 10
