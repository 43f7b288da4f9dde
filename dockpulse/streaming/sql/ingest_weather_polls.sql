WITH responses AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS response
    FROM weather_polls
)
SELECT poll_id, try_cast((response -> '/main/temp')::VARCHAR AS DOUBLE) AS temp,
    coalesce(try_cast((response -> '/rain/1h')::VARCHAR AS DOUBLE), 0) AS rain,
    epoch_us(fetched_at) // 1000000 AS "timestamp"
FROM responses
WHERE temp IS NOT NULL
