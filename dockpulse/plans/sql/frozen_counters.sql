WITH readings AS (
    SELECT * FROM station_status
    WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL AND free_racks IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY station_id, event_time)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time) - row_number() OVER (
        PARTITION BY station_id, bikes_available, free_racks ORDER BY event_time
    ) AS island
    FROM readings
)
SELECT station_id, min(event_time) AS frozen_from, max(event_time) AS frozen_until,
    bikes_available, free_racks, count(*) AS readings
FROM islands
GROUP BY station_id, bikes_available, free_racks, island
HAVING count(*) >= 10 AND epoch_us(frozen_until) - epoch_us(frozen_from) >= 43200000000
