SELECT station_id, name,
    round(avg(occupancy_rate)::DECIMAL(38, 6), 2)::DOUBLE AS avg_occupancy_pct,
    min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
    count(*) AS number_of_records, count(*) FILTER (rain > 0) AS wet_records,
    count(*) FILTER (occupancy_rate < 10) AS alerts
FROM $polled_places s
JOIN $ingest_weather_polls w ON s."timestamp" // 900 = w."timestamp" // 900
WHERE coalesce(length(name), 0) <= 255
GROUP BY ALL
