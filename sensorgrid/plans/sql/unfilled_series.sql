-- The complete grid of every cleaned series and default measure, before gaps are filled.
-- uses: cleaning_stages, measure_values
WITH samples AS (
    SELECT bron, site, room AS series, measure_name, tijdstip, ts,
           CASE bron WHEN 'ramen' THEN max(value) ELSE avg(value) END AS value
    FROM cleaning_stages JOIN measure_values USING (bron, id)
    WHERE is_kept AND (bron IN ('klimaat', 'ramen')
                       OR measure_name IN ('delta_t', 'aanvoersnelheid', 'afvoersnelheid', 'aantal_personen'))
    GROUP BY bron, site, room, measure_name, tijdstip, ts
    UNION ALL
    SELECT bron, device_id, device_id, measure_name, tijdstip, ts, value
    FROM measure_values
    WHERE device_id IS NOT NULL AND measure_name IN
        ('air_temperature', 'housing_temperature', 'global_radiation', 'brightness_east', 'precipitation')
    QUALIFY tijdstip >= min(tijdstip) FILTER (minute(tijdstip) % 10 = 0) OVER (PARTITION BY device_id)
), buckets AS (
    SELECT bron, site, series, measure_name, ts,
           CASE WHEN measure_name IN ('raamopen', 'precipitation') THEN max(value) ELSE avg(value) END AS value
    FROM samples GROUP BY bron, site, series, measure_name, ts
), grid AS (
    SELECT bron, site, series, measure_name, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts
    FROM buckets GROUP BY bron, site, series, measure_name
)
SELECT * FROM grid LEFT JOIN buckets USING (bron, site, series, measure_name, ts)
