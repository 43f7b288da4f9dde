WITH hours AS (
    SELECT station_id, list(DISTINCT epoch_us(event_time) // 3600000000) AS alerted
    FROM alert_log GROUP BY ALL
)
SELECT x.station_id AS station_a, y.station_id AS station_b, distance_m,
    len(x.alerted) AS hours_a, len(y.alerted) AS hours_b,
    len(list_intersect(x.alerted, y.alerted)) AS shared_hours,
    len(list_intersect(x.alerted, y.alerted)) / list_unique(x.alerted || y.alerted) AS overlap
FROM $station_distances
JOIN hours x ON x.station_id = a.station_id
JOIN hours y ON y.station_id = b.station_id
WHERE x.station_id < y.station_id AND distance_m <= 1000
