-- uses: climate_buckets, bucket_values
WITH unit AS (
    SELECT room, ts, max(value) FILTER (measure_name = 'afvoer_temp') AS exhaust,
           max(value) FILTER (measure_name = 'rel_vochtigheid') AS humidity,
           max(value) FILTER (measure_name = 'co2') AS unit_co2
    FROM bucket_values WHERE bron = 'ventilatie' GROUP BY room, ts
)
SELECT room, ts, coalesce(c.temperatuur, exhaust) AS temperatuur,
       coalesce(c.relatieve_vochtigheid, humidity) AS relatieve_vochtigheid, coalesce(c.co2, unit_co2) AS co2,
       if(c.temperatuur IS NULL, if(exhaust IS NULL, 'none', 'backup'), 'primary') AS temperatuur_origin,
       if(c.relatieve_vochtigheid IS NULL, if(humidity IS NULL, 'none', 'backup'), 'primary') AS vochtigheid_origin,
       if(c.co2 IS NULL, if(unit_co2 IS NULL, 'none', 'backup'), 'primary') AS co2_origin
FROM climate_buckets AS c FULL JOIN unit USING (room, ts)
