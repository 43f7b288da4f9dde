SELECT station_id, count(*) AS samples,
    CASE WHEN count(DISTINCT occupancy_rate) > 1 AND count(DISTINCT temp) > 1
        THEN corr(occupancy_rate, temp) END AS temp_correlation,
    CASE WHEN count(DISTINCT occupancy_rate) > 1 AND count(DISTINCT rain) > 1
        THEN corr(occupancy_rate, rain) END AS rain_correlation
FROM station_status
WHERE COLUMNS(['station_id', 'occupancy_rate', 'temp', 'rain']) IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 100
