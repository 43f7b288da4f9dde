SELECT * EXCLUDE (timely, completed_at) FROM $weather_pairs
