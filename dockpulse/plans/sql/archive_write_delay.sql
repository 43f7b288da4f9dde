WITH hours AS (
    SELECT to_timestamp(epoch_us(processed_at) // 3600000000 * 3600) AS hour_start,
        count(*) AS row_count, count(DISTINCT processed_at) AS batches,
        list_sort(list((epoch_us(processed_at) - epoch_us(event_time)) / 1e6)) AS delays
    FROM station_status
    GROUP BY ALL
)
SELECT hour_start, row_count, batches,
    delays[(row_count * 50 + 99) // 100] AS median_delay,
    delays[(row_count * 95 + 99) // 100] AS p95_delay,
    delays[row_count] AS max_delay
FROM hours
