SELECT station_id, to_timestamp(epoch(date_trunc('hour', utc))) AS hour_start,
    count(*) AS row_count, count(occupancy_rate) AS rated_rows,
    avg(occupancy_rate) AS avg_occupancy,
    min(bikes_available) AS min_bikes, max(bikes_available) AS max_bikes,
    avg(temp) AS avg_temp, max(rain) AS max_rain
FROM (SELECT * FROM $dated_history QUALIFY utc::DATE < max(utc::DATE) OVER () - 7)
GROUP BY ALL
