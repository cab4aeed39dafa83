-- uses: room_values
WITH sides AS (SELECT bron, measure_name, room, ts, avg(value) AS value, count(*) AS n FROM room_values GROUP BY ALL)
SELECT room, ts, air.value AS co2, people.value AS aantal_personen, air.n AS n_climate, people.n AS n_counter
FROM sides AS air JOIN sides AS people USING (room, ts)
WHERE air.bron = 'klimaat' AND air.measure_name = 'co2' AND people.measure_name = 'aantal_personen'
