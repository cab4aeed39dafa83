-- Each reading once per room.
-- uses: readings, device_rooms
SELECT * FROM readings JOIN device_rooms USING (bron, device_id)
