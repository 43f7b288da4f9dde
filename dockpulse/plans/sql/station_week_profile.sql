SELECT station_id, isodow(utc)::INT AS weekday, hour(utc)::INT AS hour_of_day,
    count(*) AS readings, avg(occupancy_rate) AS avg_occupancy,
    median(occupancy_rate) AS median_occupancy, avg((occupancy_rate < 10)::INT) AS low_share
FROM $rated_readings
GROUP BY ALL
