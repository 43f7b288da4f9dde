WITH steps AS (
    SELECT station_id, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY station_id ORDER BY event_time) AS gap_end
    FROM (SELECT DISTINCT station_id, event_time FROM station_status WHERE station_id IS NOT NULL)
), gaps AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM steps WHERE gap_seconds > 3600
)
SELECT gaps.*, instants.micros >= epoch_us(gap_end) - 300000000 AS system_wide
FROM gaps
ASOF JOIN (SELECT DISTINCT epoch_us(event_time) AS micros FROM station_status) instants
    ON epoch_us(gap_start) + 300000000 < instants.micros
