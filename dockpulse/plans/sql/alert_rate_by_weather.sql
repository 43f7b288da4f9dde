SELECT (floor(temp / 5) * 5)::INT AS temp_from,
    CASE WHEN rain <= 0 THEN 'none' WHEN rain <= 2.5 THEN 'light' ELSE 'heavy' END AS rain_class,
    count(sent_at) AS alerts, count(processed_at) AS samples,
    1000 * count(sent_at) / nullif(count(processed_at), 0) AS alerts_per_1000
FROM (SELECT * FROM alert_log UNION ALL BY NAME SELECT * FROM station_status)
WHERE rain IS NOT NULL AND temp BETWEEN -100 AND 100
GROUP BY ALL
