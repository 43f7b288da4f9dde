-- Every station poll with the list of places of its first city, if it is usable.
WITH lists AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END
        -> '/countries/0/cities/0/places' AS list
    FROM station_polls
)
SELECT poll_id, feed_id, fetched_at, http_status,
    (CASE WHEN json_type(list) = 'ARRAY' THEN list END)::JSON[] AS places
FROM lists
