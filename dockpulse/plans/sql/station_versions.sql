WITH readings AS (
    SELECT * FROM station_status
    WHERE station_id IS NOT NULL AND name IS NOT NULL AND bike_racks IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY station_id, event_time)
), marked AS (
    SELECT *, (name, bike_racks) IS DISTINCT FROM lag((name, bike_racks))
        OVER (PARTITION BY station_id ORDER BY event_time) AS changed
    FROM readings
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY station_id ORDER BY event_time))::INT
        AS version
    FROM marked
)
SELECT station_id, version, name, bike_racks, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
    count(*) AS readings
FROM numbered
GROUP BY station_id, version, name, bike_racks
