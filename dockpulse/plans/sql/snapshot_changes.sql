WITH listings AS (
    SELECT feed_id, poll_id, fetched_at, station_id, arg_max(bikes_available, place_index) AS bikes,
        dense_rank() OVER (PARTITION BY feed_id ORDER BY fetched_at, poll_id) AS turn
    FROM $polled_places
    WHERE station_id IS NOT NULL
    GROUP BY feed_id, poll_id, fetched_at, station_id
), compared AS (
    SELECT *
    FROM (SELECT feed_id, turn + 1 AS turn, station_id, bikes AS bikes_before FROM listings)
    FULL JOIN (SELECT feed_id, turn, station_id, bikes AS bikes_after FROM listings)
        USING (feed_id, turn, station_id)
)
SELECT poll_id, station_id, feed_id, fetched_at,
    CASE WHEN bikes_before IS NULL THEN 'appeared' WHEN bikes_after IS NULL THEN 'disappeared'
        ELSE 'bikes_changed' END AS change,
    bikes_before, bikes_after
FROM compared
JOIN (SELECT DISTINCT feed_id, turn, poll_id, fetched_at FROM listings) USING (feed_id, turn)
WHERE turn > 1 AND bikes_before IS DISTINCT FROM bikes_after
