-- uses: readings
SELECT bron, device_id, count(*) AS n_readings, count(delay) AS n_compared, min(delay) AS min_skew,
       max(delay) AS max_skew, avg(delay) AS mean_skew, count(*) FILTER (abs(delay) > 60) AS n_over_minute
FROM readings WHERE device_id IS NOT NULL GROUP BY bron, device_id
