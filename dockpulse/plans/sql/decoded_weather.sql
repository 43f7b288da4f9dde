-- Every weather message with its typed fields.
WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM weather_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
    FROM texts
), fields AS (
    SELECT message_id, received_at, value, body,
        try_cast((body -> 'temp')::VARCHAR AS DOUBLE) AS temp,
        try_cast((body -> 'rain')::VARCHAR AS DOUBLE) AS rain,
        try_cast(regexp_extract(body -> 'timestamp', '^-?\d+$') AS BIGINT) AS stamp
    FROM objects
)
SELECT *,
    CASE WHEN stamp BETWEEN 0 AND 4102444799 THEN stamp END AS epoch_second,
    to_timestamp(epoch_second) AS weather_time,
    epoch_second // 900 AS bucket,
    epoch_us(received_at) - epoch_second * 1000000 BETWEEN 0 AND 600000000 AS timely
FROM fields
