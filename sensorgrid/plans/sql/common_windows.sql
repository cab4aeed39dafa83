-- uses: room_readings
WITH series AS (
    SELECT site, bron, room, min(tijdstip) AS first_ts, max(tijdstip) AS last_ts FROM room_readings GROUP BY ALL
)
SELECT site, coalesce(bron, 'all') AS bron, count(*) AS n_series, max(first_ts) AS start_ts, min(last_ts) AS end_ts,
       first(room ORDER BY first_ts DESC, room) AS start_room, first(room ORDER BY last_ts, room) AS end_room,
       max(first_ts) > min(last_ts) AS is_empty
FROM series GROUP BY GROUPING SETS ((site, bron), (site))
