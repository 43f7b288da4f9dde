SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start,
    CASE WHEN rain > 0 THEN 'wet' ELSE 'dry' END AS rain_label,
    CASE WHEN temp < 10 THEN 'cold' WHEN temp <= 20 THEN 'mild' ELSE 'warm' END AS temp_label,
    count(*) AS samples, avg(occupancy_rate) AS avg_occupancy, avg(bikes_available) AS avg_bikes
FROM $weather_pairs
WHERE timely
GROUP BY ALL
