WITH marked AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY station_id ORDER BY received_at
    ) > 1800000000 AS starts
    FROM $decoded_alerts
    WHERE station_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id ORDER BY received_at)
        AS incident
    FROM marked
)
SELECT station_id, min(received_at) AS opened_at, max(received_at) AS last_alert_at,
    count(*) AS alerts, min(occupancy_rate) AS min_occupancy, max(rain) AS max_rain
FROM numbered
GROUP BY station_id, incident
