-- uses: climate_buckets
WITH mornings AS (
    SELECT room, ts::DATE AS day_date, max(temperatuur) FILTER (ts::TIME = TIME '07:00:00') AS start_temperatuur,
           (min(hour(ts) * 60 + minute(ts)) FILTER (temperatuur >= 20) - 420)::INT AS warmup_minutes
    FROM climate_buckets WHERE hour(ts) BETWEEN 7 AND 18 GROUP BY room, day_date
)
SELECT *, max(warmup_minutes) OVER (PARTITION BY room) AS worst_minutes
FROM mornings WHERE start_temperatuur IS NOT NULL
