-- Each room reading with whether it lies in its site's common window, and after its room's aligned start.
-- uses: room_readings
WITH extents AS (
    SELECT bron, site, room, min(tijdstip) AS first_ts, max(tijdstip) AS last_ts FROM room_readings GROUP BY ALL
), windows AS (
    SELECT bron, site, max(first_ts) AS opens, min(last_ts) AS closes FROM extents WHERE bron <> 'weather' GROUP BY ALL
), cropped AS (
    SELECT *, tijdstip BETWEEN opens AND closes AS is_inside FROM room_readings JOIN windows USING (bron, site)
)
SELECT bron, id, site, room, is_inside,
       is_inside AND (tijdstip >= min(tijdstip) FILTER (is_inside AND minute(tijdstip) % 10 = 0)
                                  OVER (PARTITION BY bron, room)) IS TRUE AS is_kept
FROM cropped
