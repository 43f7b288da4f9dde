WITH steps AS (
    SELECT *, bikes_available::BIGINT - lag(bikes_available) OVER station AS step
    FROM $counted_readings
    WINDOW station AS (PARTITION BY station_id ORDER BY utc)
    QUALIFY utc <= lag(utc) OVER station + INTERVAL 1 HOUR
)
SELECT station_id, utc::DATE AS event_date,
    coalesce(sum(-step) FILTER (step BETWEEN -7 AND -1), 0)::BIGINT AS pickups,
    coalesce(sum(step) FILTER (step BETWEEN 1 AND 7), 0)::BIGINT AS dropoffs,
    count(*) FILTER (abs(step) >= 8) AS van_visits,
    coalesce(sum(step) FILTER (abs(step) >= 8), 0)::BIGINT AS van_net_bikes
FROM steps
GROUP BY ALL
