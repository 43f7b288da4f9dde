WITH quarters AS (
    SELECT epoch_us(event_time) // 900000000 AS n, coalesce(bool_or(rain > 0), false) AS wet,
        count(*) AS samples, count(*) FILTER (occupancy_rate < 10) AS low_samples,
        avg(occupancy_rate) AS avg_occupancy
    FROM station_status
    GROUP BY ALL
), onsets AS (
    SELECT n FROM quarters
    QUALIFY wet AND NOT bool_or(wet) OVER (ORDER BY n RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT to_timestamp(o.n * 900) AS onset_time, ((q.n - o.n) * 15)::INT AS offset_minutes,
    samples, low_samples, avg_occupancy
FROM onsets o
JOIN quarters q ON q.n BETWEEN o.n - 4 AND o.n + 8
