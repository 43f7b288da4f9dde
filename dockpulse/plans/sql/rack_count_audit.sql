SELECT station_id, count(*) AS row_count,
    count(*) FILTER (docks > 0) AS from_sum,
    count(*) FILTER ((docks > 0) IS NOT TRUE AND bike_racks > 0) AS from_racks,
    count(*) FILTER ((docks > 0 OR bike_racks > 0) IS NOT TRUE) AS from_default,
    count(*) FILTER (bike_racks > 0 AND docks < bike_racks) AS docks_missing,
    count(*) FILTER (bike_racks > 0 AND docks > bike_racks) AS overfull,
    count(*) FILTER (bikes_available < 0 OR bike_racks < 0 OR free_racks < 0) AS negative_counts,
    count(*) FILTER (occupancy_rate > 100) AS rate_over_100
FROM (SELECT *, bikes_available::BIGINT + free_racks AS docks FROM station_status)
GROUP BY ALL
