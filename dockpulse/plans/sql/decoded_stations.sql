-- Every station message with its typed fields, capacity and occupancy.
WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM station_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM texts
), fields AS (
    SELECT message_id, received_at, value, body,
        try_cast(regexp_extract(body -> 'station_id', '^-?\d+$') AS BIGINT) AS station_id,
        body ->> 'name' AS name,
        try_cast(regexp_extract(body -> 'bikes_available', '^-?\d+$') AS INT) AS bikes_available,
        try_cast(regexp_extract(body -> 'bike_racks', '^-?\d+$') AS INT) AS bike_racks,
        try_cast(regexp_extract(body -> 'free_racks', '^-?\d+$') AS INT) AS free_racks,
        try_cast(regexp_extract(body -> 'timestamp', '^-?\d+$') AS BIGINT) AS stamp
    FROM objects
)
SELECT *,
    CASE WHEN stamp BETWEEN 0 AND 4102444799 THEN stamp END AS epoch_second,
    to_timestamp(epoch_second) AS event_time,
    epoch_second // 900 AS bucket,
    epoch_us(received_at) - epoch_second * 1000000 BETWEEN 0 AND 600000000 AS timely,
    bikes_available::BIGINT + free_racks AS docks,
    CASE WHEN docks > 0 THEN docks WHEN bike_racks > 0 THEN bike_racks ELSE 10 END AS capacity,
    bikes_available / capacity * 100e0 AS occupancy_rate
FROM fields
