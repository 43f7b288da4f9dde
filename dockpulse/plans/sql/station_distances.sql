-- The distance between any two stations of the map, in both directions.
WITH layer AS (SELECT * FROM $station_map_layer WHERE lat IS NOT NULL)
SELECT a, b, round(2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
))))::INT AS distance_m
FROM layer a
JOIN layer b ON a.station_id <> b.station_id
