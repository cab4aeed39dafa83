-- Reads the table guessed_rooms(raam_id, room), because SQL has no Ratcliff/Obershelp ratio to make it with.
-- uses: room_readings, readings
WITH windows AS (
    SELECT site, max(first_ts) AS opens, min(last_ts) AS closes
    FROM (SELECT site, min(tijdstip) AS first_ts, max(tijdstip) AS last_ts FROM room_readings WHERE bron = 'ramen'
          GROUP BY site, room)
    GROUP BY site
), kept AS (
    SELECT room, time_bucket(INTERVAL 10 MINUTE, tijdstip) AS ts, raamopen
    FROM (SELECT id, room FROM room_readings WHERE bron = 'ramen'
          UNION ALL SELECT id, room FROM ramen JOIN guessed_rooms ON lower(ramen.raam_id) = guessed_rooms.raam_id)
    JOIN ramen USING (id) JOIN lokalen ON naam = room JOIN windows USING (site)
    WHERE tijdstip BETWEEN opens AND closes
    QUALIFY tijdstip >= min(tijdstip) FILTER (minute(tijdstip) % 10 = 0) OVER (PARTITION BY room)
), buckets AS (
    SELECT room, ts, max(raamopen)::DOUBLE AS value FROM kept GROUP BY ALL
), usual AS (
    SELECT room, value AS most_frequent FROM buckets WHERE value IS NOT NULL
    GROUP BY room, value QUALIFY row_number() OVER (PARTITION BY room ORDER BY count(*) DESC, value) = 1
)
SELECT room, ts, coalesce(value, most_frequent) AS ramen_raamopen
FROM (SELECT room, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts FROM buckets GROUP BY room)
LEFT JOIN buckets USING (room, ts) LEFT JOIN usual USING (room)
