SELECT table_name, make_timestamp(epoch_us(event_time))::DATE AS event_date,
    count(*) AS row_count, count(DISTINCT station_id) AS stations,
    min(id) AS min_id, max(id) AS max_id,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM (
    SELECT 'station_status' AS table_name, * FROM station_status
    UNION ALL BY NAME
    SELECT 'alert_log' AS table_name, * FROM alert_log
)
WHERE coalesce(length(name), 0) <= 255
GROUP BY ALL
