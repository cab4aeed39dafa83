-- uses: bucket_values
SELECT room, (isodow(ts) - 1)::INT AS day_of_week, (hour(ts) * 6 + minute(ts) // 10)::INT AS slot_of_day,
       count(*) AS n_days, avg(value) AS mean_persons, median(value) AS median_persons,
       avg((value >= 1)::INT) AS occupied_share
FROM bucket_values WHERE measure_name = 'aantal_personen' AND value IS NOT NULL GROUP BY ALL
