WITH choices AS (
    SELECT a.station_id AS station_id, b.station_id AS alternative_id, distance_m,
        b.bikes_available AS alternative_bikes,
        row_number() OVER (PARTITION BY a.station_id ORDER BY distance_m, b.station_id) AS choice
    FROM $station_distances
    WHERE NOT b.low_stock AND distance_m <= 1000
    QUALIFY choice <= 3
)
SELECT station_id, coalesce(choice, 0)::INT AS choice, alternative_id, distance_m, alternative_bikes
FROM $station_map_layer
LEFT JOIN choices USING (station_id)
WHERE low_stock AND lat IS NOT NULL
