SELECT a.station_id, a.alert_time, a.logged_rows, s.event_time AS recovered_at,
    (epoch_us(s.event_time) - epoch_us(a.alert_time)) / 1e6 AS recovery_seconds
FROM (
    SELECT station_id, event_time AS alert_time, count(*) AS logged_rows
    FROM alert_log WHERE station_id IS NOT NULL GROUP BY ALL
) a
ASOF LEFT JOIN (
    SELECT DISTINCT station_id, event_time FROM station_status WHERE occupancy_rate >= 10
) s ON a.station_id = s.station_id AND a.alert_time < s.event_time
