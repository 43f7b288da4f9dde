SELECT to_timestamp((epoch_us(received_at) // 900000000 - shift) * 900) AS window_start,
    count(*) AS alerts, count(DISTINCT station_id) AS stations,
    count(DISTINCT station_id) FILTER (bikes_available <= 0) AS empty_stations
FROM (SELECT *, unnest([0, 1, 2, 3]) AS shift FROM $decoded_alerts)
GROUP BY ALL
