WITH seen AS (SELECT DISTINCT station_id, epoch_second FROM $decoded_stations WHERE timely),
followed AS (
    SELECT *, lead(epoch_second) OVER (PARTITION BY station_id ORDER BY epoch_second) AS resumed,
        max(epoch_second) OVER () AS stream_end
    FROM seen
)
SELECT station_id, to_timestamp(epoch_second) AS last_seen, to_timestamp(resumed) AS resumed_at
FROM followed
WHERE station_id IS NOT NULL AND coalesce(resumed, stream_end) - epoch_second > 300
