WITH sized AS (
    SELECT *, len([p FOR p IN places IF json_type(p) = 'OBJECT'])::INT AS size FROM $opened_polls
)
SELECT feed_id, count(*) AS polls,
    count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed,
    count(*) FILTER (http_status < 400 AND places IS NULL) AS unreadable,
    count(places) AS usable, min(size) AS min_places, max(size) AS max_places,
    max(fetched_at) FILTER (places IS NOT NULL) AS last_usable_at
FROM sized
GROUP BY ALL
