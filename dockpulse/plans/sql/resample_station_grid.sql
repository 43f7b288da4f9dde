WITH readings AS (SELECT *, epoch_us(event_time) AS micros FROM $rated_readings),
grid AS (
    SELECT station_id, 900000000 * unnest(generate_series(
        (min(micros) + 899999999) // 900000000, max(micros) // 900000000
    )) AS micros
    FROM readings
    GROUP BY station_id
)
SELECT g.station_id, to_timestamp(g.micros // 1000000) AS grid_time, r.event_time AS observed_at,
    r.bikes_available, r.occupancy_rate
FROM grid g
ASOF JOIN readings r ON g.station_id = r.station_id AND g.micros >= r.micros
WHERE g.micros - r.micros <= 3600000000
