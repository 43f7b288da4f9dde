SELECT to_timestamp(epoch_us(completed_at) // 10000000 * 10) AS trigger_start,
    count(*) AS row_count, count(*) FILTER (occupancy_rate < 10) AS alert_count,
    avg(occupancy_rate) AS avg_occupancy, avg(temp) AS avg_temp, avg(bikes_available) AS avg_bikes
FROM $weather_pairs
WHERE timely
GROUP BY ALL
