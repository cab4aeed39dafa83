-- uses: unfilled_series, feature_rows, seasons
WITH cells AS (
    SELECT room, f.ts, split, bron || '_' || measure_name AS feature, value
    FROM (SELECT room, ts, unnest([room, site]) AS series FROM feature_rows) AS f
    JOIN unfilled_series USING (series, ts)
    JOIN seasons ON f.ts::DATE BETWEEN first_day AND last_day
    QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY room, f.ts)
)
SELECT * FROM cells PIVOT (max(value) FOR feature IN (
    'weather_air_temperature', 'weather_housing_temperature', 'weather_global_radiation', 'weather_brightness_east',
    'weather_precipitation', 'radiatoren_delta_t', 'ventilatie_aanvoersnelheid', 'ventilatie_afvoersnelheid',
    'klimaat_temperatuur', 'klimaat_relatieve_vochtigheid', 'klimaat_co2', 'personentellers_aantal_personen',
    'ramen_raamopen'))
