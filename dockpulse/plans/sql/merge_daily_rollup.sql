SELECT station_id, utc::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (occupancy_rate < 10) AS alert_rows, avg(occupancy_rate) AS avg_occupancy,
    min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
    max(processed_at) AS last_processed_at
FROM $dated_history
GROUP BY ALL
