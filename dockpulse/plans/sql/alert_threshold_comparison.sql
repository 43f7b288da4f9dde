SELECT utc::DATE AS event_date, threshold_pct, count(*) AS samples,
    count(*) FILTER (occupancy_rate < threshold_pct) AS alerts,
    count(DISTINCT station_id) AS stations,
    count(DISTINCT station_id) FILTER (occupancy_rate < threshold_pct) AS alerting_stations
FROM $dated_history, unnest([5, 10, 15, 20, 25]) AS thresholds(threshold_pct)
WHERE occupancy_rate IS NOT NULL
GROUP BY event_date, threshold_pct
