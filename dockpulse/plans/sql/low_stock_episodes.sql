WITH marked AS (
    SELECT *,
        (lag(occupancy_rate) OVER station < 10 AND utc <= lag(utc) OVER station + INTERVAL 1 HOUR)
            IS NOT TRUE AS starts,
        CASE WHEN lead(utc) OVER station <= utc + INTERVAL 1 HOUR
            THEN lead(event_time) OVER station END AS followed_at
    FROM $rated_readings
    WINDOW station AS (PARTITION BY station_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY event_time) AS episode
    FROM marked
    WHERE occupancy_rate < 10
)
SELECT station_id, min(event_time) AS started_at, max(event_time) AS last_low_at,
    last(followed_at ORDER BY event_time) AS recovered_at,
    count(*) AS readings, min(occupancy_rate) AS min_occupancy
FROM numbered
GROUP BY station_id, episode
