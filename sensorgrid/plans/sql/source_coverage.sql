-- uses: room_readings
WITH expected AS (
    SELECT naam AS room, room_order,
           unnest(['klimaat', 'radiatoren', 'ventilatie', 'personentellers', 'ramen', 'weather']) AS bron
    FROM lokalen
)
SELECT room, bron, room_order, count(id) > 0 AS has_source, count(DISTINCT device_id) AS n_devices,
       count(id) AS n_readings, min(tijdstip) AS first_ts, max(tijdstip) AS last_ts
FROM expected LEFT JOIN room_readings USING (room, bron) GROUP BY room, bron, room_order
