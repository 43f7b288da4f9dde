WITH posts AS (
    SELECT *, coalesce(http_status = 429 OR http_status >= 500, true) AS may_pass,
        coalesce(sum(if(retry_after >= 0, retry_after, 1 << attempt)) OVER (
            PARTITION BY message_id, channel ORDER BY attempt
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS wait_seconds
    FROM $answered_posts
)
SELECT message_id, channel, attempt AS attempts, http_status,
    CASE WHEN may_pass THEN 'gave_up' WHEN http_status < 400 THEN 'sent' ELSE 'rejected' END AS outcome,
    wait_seconds
FROM posts
WHERE NOT may_pass OR attempt = 5
QUALIFY attempt = min(attempt) OVER (PARTITION BY message_id, channel)
    AND NOT (attempt = 1 AND outcome = 'sent')
