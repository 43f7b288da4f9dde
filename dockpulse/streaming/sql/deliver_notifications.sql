SELECT message_id, channel, http_status, retry_after,
    if(http_status < 400, 'sent', 'failed') AS outcome
FROM $answered_posts
WHERE attempt = 1
