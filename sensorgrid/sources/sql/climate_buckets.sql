-- Plain means of the indoor climate per room and bucket, with the head count of that bucket.
-- uses: bucket_values
SELECT room, ts,
       max(value) FILTER (bron = 'klimaat' AND measure_name = 'temperatuur') AS temperatuur,
       max(value) FILTER (measure_name = 'relatieve_vochtigheid') AS relatieve_vochtigheid,
       max(value) FILTER (bron = 'klimaat' AND measure_name = 'co2') AS co2,
       max(value) FILTER (measure_name = 'aantal_personen') AS aantal_personen
FROM bucket_values GROUP BY room, ts HAVING bool_or(bron = 'klimaat')
