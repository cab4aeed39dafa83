-- uses: room_values
SELECT room, ts - to_minutes(back) AS window_start,
       avg(value) AS mean_co2, max(value) AS max_co2, count(value) AS n_values
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM room_values WHERE bron = 'klimaat' AND measure_name = 'co2')
GROUP BY room, window_start HAVING mean_co2 > 1000
