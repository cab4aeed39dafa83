-- uses: climate_buckets
SELECT room, ts, (hour(ts) * 6 + minute(ts) // 10)::INT AS slot_of_day, (isodow(ts) - 1)::INT AS day_of_week,
       month(ts)::INT AS month_of_year, quarter(ts)::INT AS quarter_of_year, temperatuur, co2
FROM climate_buckets
