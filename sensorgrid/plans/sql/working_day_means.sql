-- Each room's mean per measure from 07:00 to 19:00 on a Monday to Friday.
-- uses: room_values
SELECT site, room, measure_name, ts::DATE AS day_date, avg(value) AS day_value
FROM room_values
WHERE value IS NOT NULL AND hour(ts) BETWEEN 7 AND 18 AND isodow(ts) <= 5
  AND (measure_name IN ('delta_t', 'aanvoersnelheid', 'aantal_personen')
       OR bron = 'klimaat' AND measure_name IN ('temperatuur', 'co2'))
GROUP BY ALL
