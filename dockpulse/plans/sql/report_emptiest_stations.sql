SELECT station_id, name,
    round(avg(occupancy_rate)::DECIMAL(38, 6), 2)::DOUBLE AS avg_occupancy_pct,
    min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
    count(*) AS number_of_records
FROM station_status
GROUP BY ALL
ORDER BY avg_occupancy_pct NULLS LAST, station_id NULLS LAST, name NULLS LAST
LIMIT 10
