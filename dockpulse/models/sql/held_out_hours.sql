-- The hours that the next-hour models are judged on, with what really happened in them.
WITH hours AS (
    SELECT station_id, date_trunc('hour', utc) AS start,
        avg(occupancy_rate) AS mean, min(occupancy_rate) < 10 AS low
    FROM $dated_history
    WHERE station_id IS NOT NULL AND occupancy_rate IS NOT NULL
    GROUP BY ALL
)
SELECT h.station_id, to_timestamp(epoch(h.start)) AS hour_start,
    h.mean AS actual, p.mean AS previous, h.low AS ran_low, NOT p.low AS stocked
FROM hours h
JOIN hours p ON p.station_id = h.station_id AND p.start = h.start - INTERVAL 1 HOUR
WHERE h.start >= (SELECT max(utc)::DATE - 2 FROM $dated_history)
