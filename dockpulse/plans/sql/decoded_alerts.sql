-- Every alert message that is a JSON object, with defaults for the fields it lacks.
WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM alert_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM texts
)
SELECT message_id, received_at,
    try_cast(regexp_extract(body -> 'station_id', '^-?\d+$') AS BIGINT) AS station_id,
    coalesce(body ->> 'name', 'Nieznana') AS name,
    coalesce(try_cast(regexp_extract(body -> 'bikes_available', '^-?\d+$') AS INT), 0)
        AS bikes_available,
    coalesce(try_cast(regexp_extract(body -> 'capacity', '^-?\d+$') AS BIGINT), 10) AS capacity,
    coalesce(try_cast((body -> 'occupancy_rate')::VARCHAR AS DOUBLE), 0) AS occupancy_rate,
    coalesce(try_cast((body -> 'temp')::VARCHAR AS DOUBLE), 20) AS temp,
    coalesce(try_cast((body -> 'rain')::VARCHAR AS DOUBLE), 0) AS rain,
    try_cast(regexp_extract(body ->> 'event_time', '^.+T.+(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ)
        AS event_time
FROM objects
WHERE body IS NOT NULL
