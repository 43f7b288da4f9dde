WITH merged AS (
    SELECT station_id, event_time, occupancy_rate, false AS added FROM station_status
    UNION ALL
    SELECT p.station_id, p.event_time, p.occupancy_rate, true
    FROM $weather_pairs p
    ANTI JOIN station_status s
        ON s.station_id IS NOT DISTINCT FROM p.station_id AND s.event_time = p.event_time
    WHERE coalesce(length(p.name), 0) <= 255
)
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, station_id,
    count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    avg(occupancy_rate) AS avg_occupancy
FROM merged
GROUP BY ALL
