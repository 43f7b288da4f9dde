WITH hours AS (
    SELECT station_id, hour(utc) AS hour_of_day, rain_label,
        avg(occupancy_rate) AS mean, count(*) AS n
    FROM $dated_history
    WHERE COLUMNS(['station_id', 'occupancy_rate', 'rain']) IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, count(*)::INT AS matched_hours,
    avg(wet.mean) AS wet_occupancy, avg(dry.mean) AS dry_occupancy,
    sum(wet.n)::BIGINT AS wet_rows, sum(dry.n)::BIGINT AS dry_rows
FROM hours wet
JOIN hours dry USING (station_id, hour_of_day)
WHERE wet.rain_label = 'wet' AND dry.rain_label = 'dry'
GROUP BY ALL
