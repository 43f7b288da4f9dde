WITH centred AS (
    SELECT *, (station_id, hour(utc), isodow(utc) >= 6) AS slot,
        quantile_disc(bikes_available, 0.5) OVER (PARTITION BY slot) AS usual_bikes
    FROM $counted_readings
    QUALIFY count(*) OVER (PARTITION BY slot) >= 10
)
SELECT station_id, event_time, bikes_available, usual_bikes,
    quantile_disc(abs(bikes_available::BIGINT - usual_bikes), 0.5) OVER (PARTITION BY slot) AS spread
FROM centred
QUALIFY abs(bikes_available::BIGINT - usual_bikes) > 5 * greatest(spread, 1)
