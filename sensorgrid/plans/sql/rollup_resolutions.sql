-- uses: room_values
SELECT room, measure_name, width_minutes, time_bucket(to_minutes(width_minutes), tijdstip) AS ts, count(*) AS n_values,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT * EXCLUDE (ts), unnest([10, 30, 60, 1440]) AS width_minutes FROM room_values)
WHERE bron = 'klimaat' AND measure_name IN ('temperatuur', 'co2') AND value IS NOT NULL
GROUP BY ALL
