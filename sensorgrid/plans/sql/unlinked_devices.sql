-- uses: device_activity, device_rooms, bridge_rows
SELECT bron, device_id,
       CASE WHEN bron <> 'ramen'
                THEN if((bron, device_id) IN (SELECT bron, device_id FROM bridge_rows),
                        'room_not_listed', 'not_in_bridge')
            WHEN EXISTS (FROM lokalen WHERE contains(lower(device_id), lower(naam))) THEN 'below_cutoff'
            ELSE 'no_room_in_id' END AS reason,
       n_readings, first_ts, last_ts
FROM device_activity ANTI JOIN device_rooms USING (bron, device_id) WHERE bron <> 'weather'
