WITH days AS (
    SELECT station_id, utc::DATE AS event_date, avg(occupancy_rate) AS avg_occupancy
    FROM $dated_history
    WHERE station_id IS NOT NULL AND occupancy_rate IS NOT NULL
    GROUP BY ALL
)
SELECT d.station_id, d.event_date, d.avg_occupancy,
    max(e.avg_occupancy) FILTER (e.event_date = d.event_date - 7) AS week_before,
    avg(e.avg_occupancy) FILTER (e.event_date > d.event_date - 7) AS trailing_avg,
    (count(*) FILTER (e.event_date > d.event_date - 7))::INT AS trailing_days
FROM days d
JOIN days e ON e.station_id = d.station_id AND d.event_date - e.event_date BETWEEN 0 AND 7
GROUP BY ALL
