SELECT * EXCLUDE (capacity, timely, completed_at)
FROM $weather_pairs
WHERE timely AND coalesce(length(name), 0) <= 255
