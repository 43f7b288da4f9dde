-- The history with its UTC clock time and weather labels.
SELECT *, make_timestamp(epoch_us(event_time)) AS utc,
    CASE WHEN rain > 0 THEN 'wet' ELSE 'dry' END AS rain_label,
    CASE WHEN temp < 10 THEN 'cold' WHEN temp <= 20 THEN 'mild' ELSE 'warm' END AS temp_label
FROM station_status
