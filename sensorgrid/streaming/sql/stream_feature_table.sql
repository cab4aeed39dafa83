-- uses: room_values, instant_buckets
WITH observed AS (
    SELECT room, ts, bron || '_' || measure_name AS feature, value FROM instant_buckets
    WHERE bron = 'klimaat' OR measure_name IN ('delta_t', 'aanvoersnelheid', 'afvoersnelheid', 'aantal_personen')
    UNION ALL
    SELECT room, ts, bron || '_' || measure_name,
           if(measure_name IN ('raamopen', 'precipitation'), max(value), avg(value))
    FROM room_values
    WHERE measure_name IN
        ('air_temperature', 'housing_temperature', 'global_radiation', 'brightness_east', 'precipitation', 'raamopen')
    GROUP BY room, ts, bron, measure_name
), grid AS (
    SELECT room, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts FROM observed GROUP BY room
), carried AS (
    SELECT room, ts, feature, value AS seen,
           last_value(value IGNORE NULLS) OVER (PARTITION BY room, feature ORDER BY ts) AS latest
    FROM grid JOIN (SELECT DISTINCT room, feature FROM observed) USING (room)
    LEFT JOIN observed USING (room, ts, feature)
), complete AS (
    SELECT room, ts, feature, latest, (count(latest) OVER bucket - count(seen) OVER bucket)::INT AS n_filled
    FROM carried WINDOW bucket AS (PARTITION BY room, ts)
    QUALIFY count(latest) FILTER (feature NOT LIKE 'ventilatie%') OVER bucket = 11
)
SELECT * EXCLUDE (n_filled), n_filled FROM complete PIVOT (max(latest) FOR feature IN (
    'weather_air_temperature', 'weather_housing_temperature', 'weather_global_radiation', 'weather_brightness_east',
    'weather_precipitation', 'radiatoren_delta_t', 'ventilatie_aanvoersnelheid', 'ventilatie_afvoersnelheid',
    'klimaat_temperatuur', 'klimaat_relatieve_vochtigheid', 'klimaat_co2', 'personentellers_aantal_personen',
    'ramen_raamopen'))
