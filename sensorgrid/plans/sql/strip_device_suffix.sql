-- uses: device_activity, device_rooms
SELECT d.device_id AS sensor_id, split_part(d.device_id, '_', 1) AS base_id, room_list,
       room_list IS NOT NULL AND d.device_id NOT IN (SELECT device_id FROM device_rooms WHERE bron = 'klimaat')
           AS is_recovered,
       n_readings, first_ts, last_ts
FROM device_activity AS d
LEFT JOIN (SELECT bron, device_id, string_agg(room, ',' ORDER BY room) AS room_list FROM device_rooms GROUP BY ALL) AS r
    ON r.bron = d.bron AND r.device_id = split_part(d.device_id, '_', 1)
WHERE d.bron = 'klimaat'
