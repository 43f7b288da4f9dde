WITH arrivals AS (
    SELECT 'station' AS topic, 180 AS longest, received_at FROM station_messages
    UNION
    SELECT 'weather', 900, received_at FROM weather_messages
), pauses AS (
    SELECT *, lead(received_at) OVER (PARTITION BY topic ORDER BY received_at) AS silent_until
    FROM arrivals
)
SELECT topic, received_at AS silent_from, silent_until,
    (epoch_us(silent_until) - epoch_us(received_at)) / 1e6 AS "seconds"
FROM pauses
WHERE "seconds" > longest
