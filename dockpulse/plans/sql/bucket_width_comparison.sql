SELECT bucket_seconds, s.station_id,
    count(DISTINCT s.message_id) AS readings,
    count(DISTINCT s.message_id) FILTER (w.message_id IS NOT NULL) AS matched_readings,
    count(w.message_id) AS pairs, avg(w.temp) AS avg_temp
FROM (
    SELECT *, unnest([300, 900, 3600]) AS bucket_seconds
    FROM $decoded_stations WHERE event_time IS NOT NULL
) s
LEFT JOIN $decoded_weather w
    ON s.epoch_second // 3600 = w.epoch_second // 3600
    AND s.epoch_second // bucket_seconds = w.epoch_second // bucket_seconds
    AND abs(s.epoch_second - w.epoch_second) <= 1800
GROUP BY ALL
