-- The plain mean temperature of each room and hour in a split.
-- uses: room_values, seasons
SELECT room, date_trunc('hour', tijdstip) AS hour_start, split, avg(value) AS actual
FROM room_values JOIN seasons ON tijdstip::DATE BETWEEN first_day AND last_day
WHERE bron = 'klimaat' AND measure_name = 'temperatuur' AND value IS NOT NULL GROUP BY ALL
