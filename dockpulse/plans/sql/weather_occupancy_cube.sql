SELECT coalesce(rain_label, 'all') AS rain_label, coalesce(temp_label, 'all') AS temp_label,
    coalesce(clock, 'all') AS hour_label,
    count(*) AS samples, count(*) FILTER (occupancy_rate < 10) AS low_samples,
    count(DISTINCT station_id) AS stations, avg(occupancy_rate) AS avg_occupancy
FROM (SELECT *, strftime(utc, '%H') AS clock FROM $dated_history)
GROUP BY CUBE (rain_label, temp_label, clock)
HAVING count(*) > 0
