WITH states AS (
    SELECT *, to_timestamp(epoch_us(event_time) // 900000000 * 900) AS bucket_start
    FROM station_status
    WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id, bucket_start ORDER BY event_time DESC, id DESC
    )
)
SELECT bucket_start, count(*) AS stations, sum(bikes_available)::BIGINT AS total_bikes,
    count(*) FILTER (bikes_available <= 0) AS empty_stations,
    count(*) FILTER (occupancy_rate < 10) AS low_stations,
    count(*) FILTER (bike_racks > 0 AND free_racks <= 0) AS full_stations
FROM states
GROUP BY ALL
