WITH days AS (
    SELECT utc::DATE AS event_date, station_id,
        round(avg(occupancy_rate)::DECIMAL(38, 6), 2)::DOUBLE AS avg_occupancy_pct,
        count(*) AS row_count
    FROM $dated_history
    WHERE station_id IS NOT NULL AND occupancy_rate IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY avg_occupancy_pct, station_id)::INT
        AS day_rank
    FROM days
)
SELECT r.event_date, r.day_rank, r.station_id, r.avg_occupancy_pct, r.row_count,
    earlier.day_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.station_id = r.station_id AND earlier.event_date = r.event_date - 1
WHERE r.day_rank <= 10
