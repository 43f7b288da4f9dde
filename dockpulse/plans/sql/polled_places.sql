-- Every place of a usable poll as a station reading.
WITH elements AS (
    SELECT poll_id, feed_id, fetched_at, unnest(places) AS place,
        (generate_subscripts(places, 1) - 1)::INT AS place_index
    FROM $opened_polls
), digits AS (
    SELECT *, [
        regexp_replace(regexp_extract(field, '^(-?\d+(\.\d+)?|"\d+")$'), '"|\..*', '', 'g')
        FOR field IN json_extract(place, ['uid', 'bikes', 'bike_racks', 'free_racks'])
    ] AS numbers
    FROM elements
    WHERE json_type(place) = 'OBJECT'
)
SELECT poll_id, feed_id, fetched_at, place_index, place,
    try_cast(numbers[1] AS BIGINT) AS station_id,
    place ->> 'name' AS name,
    coalesce(try_cast(numbers[2] AS INT), 0) AS bikes_available,
    coalesce(try_cast(numbers[3] AS INT), 0) AS bike_racks,
    coalesce(try_cast(numbers[4] AS INT), 0) AS free_racks,
    epoch_us(fetched_at) // 1000000 AS "timestamp",
    bikes_available::BIGINT + free_racks AS docks,
    CASE WHEN docks > 0 THEN docks WHEN bike_racks > 0 THEN bike_racks ELSE 10 END AS capacity,
    bikes_available / capacity * 100e0 AS occupancy_rate
FROM digits
