-- uses: climate_buckets
SELECT room, ts::DATE AS day_date, if(setpoint = 20, 'day', 'night') AS regime, setpoint, count(*) AS n_buckets,
       count(*) FILTER (temperatuur < setpoint) AS n_below, min(temperatuur) AS min_temperatuur,
       coalesce(sum(setpoint - temperatuur) FILTER (temperatuur < setpoint), 0) / 6 AS degree_hours
FROM (SELECT *, if(hour(ts) BETWEEN 7 AND 18, 20, 15) AS setpoint FROM climate_buckets WHERE temperatuur IS NOT NULL)
GROUP BY room, day_date, setpoint
