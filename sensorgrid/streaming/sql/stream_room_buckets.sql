-- uses: instant_buckets
SELECT room, ts, max(value) FILTER (measure_name = 'temperatuur') AS temperatuur,
       max(value) FILTER (measure_name = 'relatieve_vochtigheid') AS relatieve_vochtigheid,
       max(value) FILTER (measure_name = 'co2') AS co2, max(n_readings) AS n_readings
FROM instant_buckets WHERE bron = 'klimaat' GROUP BY room, ts
