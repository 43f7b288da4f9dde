WITH archived AS (
    SELECT station_id, event_time, count(*) AS n
    FROM station_status WHERE occupancy_rate < 10 GROUP BY ALL
), logged AS (
    SELECT station_id, event_time, count(*) AS n FROM alert_log GROUP BY ALL
)
SELECT coalesce(a.station_id, l.station_id) AS station_id,
    coalesce(a.event_time, l.event_time) AS event_time,
    coalesce(a.n, 0) AS history_rows, coalesce(l.n, 0) AS logged_rows,
    CASE WHEN l.n IS NULL THEN 'not_logged' WHEN a.n IS NULL THEN 'not_archived'
        WHEN l.n < a.n THEN 'fewer_logged' ELSE 'more_logged' END AS finding
FROM archived a
FULL JOIN logged l ON a.station_id IS NOT DISTINCT FROM l.station_id AND a.event_time = l.event_time
WHERE a.n IS DISTINCT FROM l.n
