SELECT MAP {'wet': 'Deszczowo (Opad > 0mm)', 'dry': 'Sucho'}[rain_label] AS weather_condition,
    MAP {
        'cold': 'Zimno (< 10°C)', 'mild': 'Umiarkowanie (10-20°C)', 'warm': 'Ciepło (> 20°C)'
    }[temp_label] AS temperature_range,
    round(avg(occupancy_rate)::DECIMAL(38, 6), 2)::DOUBLE AS avg_occupancy_pct,
    round(avg(bikes_available)::DECIMAL(38, 6), 2)::DOUBLE AS avg_bikes_available,
    count(*) AS number_of_samples
FROM $dated_history
GROUP BY ALL
ORDER BY avg_occupancy_pct DESC NULLS FIRST
