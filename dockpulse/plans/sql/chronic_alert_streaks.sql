WITH dated AS (
    SELECT *, make_timestamp(epoch_us(event_time))::DATE AS alert_date FROM alert_log
), islands AS (
    SELECT *, alert_date - dense_rank() OVER (PARTITION BY station_id ORDER BY alert_date)::INT
        AS island
    FROM dated
    WHERE station_id IS NOT NULL
)
SELECT station_id, min(alert_date) AS first_date, max(alert_date) AS last_date,
    count(DISTINCT alert_date)::INT AS "days", count(DISTINCT event_time) AS alert_readings,
    max(alert_date) = (SELECT max(alert_date) FROM dated) AS ongoing
FROM islands
GROUP BY station_id, island
HAVING count(DISTINCT alert_date) >= 3
