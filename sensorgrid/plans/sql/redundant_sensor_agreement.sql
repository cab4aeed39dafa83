-- uses: room_values
WITH sensors AS (
    SELECT room, ts, bron || ':' || device_id AS sensor, avg(value) AS co2
    FROM room_values WHERE measure_name = 'co2' AND value IS NOT NULL GROUP BY ALL
)
SELECT room, a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS n_buckets, avg(a.co2 - b.co2) AS bias,
       avg(abs(a.co2 - b.co2)) AS mae,
       CASE WHEN min(a.co2) < max(a.co2) AND min(b.co2) < max(b.co2) THEN corr(a.co2, b.co2) END AS correlation
FROM sensors AS a JOIN sensors AS b USING (room, ts) WHERE a.sensor < b.sensor GROUP BY ALL
