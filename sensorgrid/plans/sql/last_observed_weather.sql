-- uses: readings, measure_values
WITH grid AS (
    SELECT device_id AS site, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts
    FROM readings WHERE bron = 'weather' AND device_id IS NOT NULL GROUP BY device_id
), seen AS (
    SELECT device_id AS site, measure_name, tijdstip, arg_max(raw, id) AS latest
    FROM measure_values WHERE bron = 'weather' AND value IS NOT NULL GROUP BY ALL
)
SELECT grid.site, ts, air.latest AS air_temperature, floor(epoch(ts - air.tijdstip))::BIGINT AS air_age_seconds,
       housing.latest AS housing_temperature, floor(epoch(ts - housing.tijdstip))::BIGINT AS housing_age_seconds
FROM grid
ASOF LEFT JOIN (FROM seen WHERE measure_name = 'air_temperature') AS air ON air.site = grid.site AND ts >= air.tijdstip
ASOF LEFT JOIN (FROM seen WHERE measure_name = 'housing_temperature') AS housing
    ON housing.site = grid.site AND ts >= housing.tijdstip
