-- Per room, measure and bucket, the mean of its instants' means.
-- uses: room_values
SELECT bron, measure_name, room, ts, avg(value) AS value, sum(n)::BIGINT AS n_readings, count(*) AS n_instants
FROM (SELECT bron, measure_name, room, ts, tijdstip, avg(value) AS value, count(*) AS n FROM room_values GROUP BY ALL)
GROUP BY ALL
