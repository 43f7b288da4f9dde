SELECT message_id, channel, attempt::INT AS attempt, http_status, retry_after
FROM $decoded_alerts
CROSS JOIN (VALUES ('discord'), ('telegram')) AS channels(channel)
CROSS JOIN range(1, 6) AS attempts(attempt)
LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY message_id, channel ORDER BY responded_at, response_id) AS attempt
    FROM chat_responses
) USING (message_id, channel, attempt)
