WITH RECURSIVE alerts AS (
    SELECT message_id, station_id, received_at, occupancy_rate,
        row_number() OVER (PARTITION BY station_id ORDER BY received_at, message_id) AS turn
    FROM $decoded_alerts
), passed AS (
    SELECT station_id, turn, received_at, 0::BIGINT AS suppressed_before
    FROM alerts WHERE turn = 1 OR station_id IS NULL
    UNION ALL
    SELECT p.station_id, min(a.turn), min(a.received_at), min(a.turn) - p.turn - 1
    FROM passed p
    JOIN alerts a ON a.station_id = p.station_id
        AND epoch_us(a.received_at) >= epoch_us(p.received_at) + 1800000000
    GROUP BY p.station_id, p.turn
)
SELECT a.* EXCLUDE (turn), p.suppressed_before
FROM alerts a
JOIN passed p ON p.station_id IS NOT DISTINCT FROM a.station_id AND p.turn = a.turn
