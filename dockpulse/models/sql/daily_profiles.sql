-- The mean rate by hour of day of each station that has all 24 hours.
SELECT station_id, list(mean ORDER BY hour_of_day) AS profile
FROM (
    SELECT station_id, hour(utc) AS hour_of_day, avg(occupancy_rate) AS mean
    FROM $dated_history
    WHERE station_id IS NOT NULL AND occupancy_rate IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) = 24
