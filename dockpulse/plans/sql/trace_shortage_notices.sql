WITH accepted AS (
    SELECT message_id, min(responded_at) AS accepted_at
    FROM chat_responses
    WHERE channel IN ('discord', 'telegram') AND http_status < 400
    GROUP BY message_id
), notices AS (
    SELECT alert.station_id, alert.event_time, topic.received_at, accepted_at
    FROM $decoded_alerts AS alert
    JOIN alert_messages AS topic USING (message_id)
    LEFT JOIN accepted USING (message_id)
)
SELECT episode.station_id, started_at, last_low_at, count(received_at) AS alerts,
    count(accepted_at) AS delivered, min(received_at) AS first_published_at,
    (epoch_us(min(accepted_at)) - epoch_us(started_at)) / 1e6 AS notice_seconds,
    CASE WHEN alerts = 0 THEN 'not_published' WHEN delivered = 0 THEN 'not_delivered'
        ELSE 'delivered' END AS finding
FROM $low_stock_episodes AS episode
LEFT JOIN notices
    ON notices.station_id = episode.station_id AND event_time BETWEEN started_at AND last_low_at
WHERE started_at >= (SELECT min(received_at) FROM alert_messages)
GROUP BY episode.station_id, started_at, last_low_at
