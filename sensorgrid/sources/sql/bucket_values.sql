-- The plain mean of each measure per room and bucket that holds readings.
-- uses: room_values
SELECT bron, measure_name, site, room, ts, avg(value) AS value FROM room_values GROUP BY ALL
