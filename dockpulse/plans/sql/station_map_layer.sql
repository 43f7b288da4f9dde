WITH newest AS (
    SELECT *, try_cast((place -> 'lat')::VARCHAR AS DOUBLE) AS north,
        try_cast((place -> 'lng')::VARCHAR AS DOUBLE) AS east,
        abs(north) <= 90 AND abs(east) <= 180 AS on_earth
    FROM $polled_places
    WHERE station_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, poll_id DESC, place_index DESC
    )
)
SELECT station_id, name, if(on_earth, north, NULL) AS lat, if(on_earth, east, NULL) AS lng,
    bikes_available, capacity, occupancy_rate, occupancy_rate < 10 AS low_stock,
    fetched_at AS seen_at
FROM newest
