WITH logged AS (
    SELECT station_id, event_time, count(*) AS n FROM alert_log GROUP BY ALL
), published AS (
    SELECT station_id, event_time, count(*) AS n FROM $decoded_alerts GROUP BY ALL
)
SELECT coalesce(l.station_id, p.station_id) AS station_id,
    coalesce(l.event_time, p.event_time) AS event_time,
    coalesce(l.n, 0) AS logged_rows, coalesce(p.n, 0) AS published_rows,
    CASE WHEN p.n IS NULL THEN 'not_published' WHEN l.n IS NULL THEN 'not_logged'
        WHEN p.n < l.n THEN 'fewer_published' ELSE 'more_published' END AS finding
FROM logged l
FULL JOIN published p
    ON l.station_id IS NOT DISTINCT FROM p.station_id AND l.event_time = p.event_time
WHERE l.n IS DISTINCT FROM p.n
    AND coalesce(l.event_time, p.event_time) >= (SELECT min(received_at) FROM alert_messages)
