-- uses: room_values
WITH instants AS (
    SELECT room, tijdstip, avg(value) FILTER (bron = 'klimaat' AND measure_name = 'temperatuur') AS temperatuur,
           avg(value) FILTER (measure_name = 'co2') AS co2,
           avg(value) FILTER (measure_name = 'aantal_personen') AS aantal_personen, count(DISTINCT (bron, id)) AS n
    FROM room_values WHERE bron IN ('klimaat', 'personentellers') GROUP BY room, tijdstip
)
SELECT room, date_trunc('hour', tijdstip - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE AS hour_start,
       avg(temperatuur) AS temperatuur, avg(co2) AS co2, avg(aantal_personen) AS aantal_personen,
       sum(n)::BIGINT AS n_readings
FROM instants GROUP BY ALL
