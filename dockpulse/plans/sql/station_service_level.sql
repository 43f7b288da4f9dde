WITH followed AS (
    SELECT *, lead(utc, 1, utc) OVER (PARTITION BY station_id ORDER BY utc) AS next_utc
    FROM $rated_readings
), by_day AS (
    SELECT *, unnest([utc::DATE, utc::DATE + 1]) AS service_date FROM followed
), held AS (
    SELECT *, (
        epoch_us(least(next_utc, utc + INTERVAL 1 HOUR, (service_date + 1)::TIMESTAMP))
        - epoch_us(greatest(utc, service_date::TIMESTAMP))
    ) / 1e6 AS duration
    FROM by_day
)
SELECT station_id, service_date, sum(duration) AS covered_seconds,
    coalesce(sum(duration) FILTER (occupancy_rate < 10), 0) AS low_seconds,
    coalesce(sum(duration) FILTER (bike_racks > 0 AND free_racks <= 0), 0) AS full_seconds,
    sum(duration * occupancy_rate) / sum(duration) AS weighted_occupancy
FROM held
WHERE duration > 0
GROUP BY ALL
