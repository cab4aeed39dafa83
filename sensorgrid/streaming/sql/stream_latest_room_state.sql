-- uses: room_values
SELECT room, measure_name, tijdstip AS last_ts, avg(value) AS latest_value, count(*) AS n_values
FROM room_values
WHERE value IS NOT NULL AND (bron = 'klimaat' AND measure_name IN ('temperatuur', 'co2')
                             OR measure_name IN ('delta_t', 'aanvoersnelheid', 'aantal_personen'))
GROUP BY room, measure_name, tijdstip
QUALIFY tijdstip = max(tijdstip) OVER (PARTITION BY room, measure_name)
