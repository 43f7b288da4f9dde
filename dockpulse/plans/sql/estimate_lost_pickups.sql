WITH steps AS (
    SELECT station_id, hour(utc) AS hour_of_day, bikes_available <= 0 AS empty,
        lead(bikes_available) OVER station - bikes_available::BIGINT AS step,
        (epoch_us(lead(utc) OVER station) - epoch_us(utc)) / 1e6 AS span
    FROM $counted_readings
    WINDOW station AS (PARTITION BY station_id ORDER BY utc)
    QUALIFY span <= 3600 AND abs(step) < 8
), rated AS (
    SELECT *, sum(greatest(-step, 0)) FILTER (NOT empty) OVER slot
        / sum(span) FILTER (NOT empty) OVER slot AS demand
    FROM steps
    WINDOW slot AS (PARTITION BY station_id, hour_of_day)
)
SELECT station_id, sum(span) FILTER (empty) AS empty_seconds,
    coalesce(sum(span) FILTER (empty AND demand IS NULL), 0) AS unknown_seconds,
    coalesce(sum(span * demand) FILTER (empty), 0) AS lost_pickups,
    coalesce(sum(-step) FILTER (NOT empty AND step < 0), 0)::BIGINT AS seen_pickups
FROM rated
GROUP BY station_id
HAVING bool_or(empty)
