-- Each value once per room.
-- uses: measure_values, device_rooms
SELECT * FROM measure_values JOIN device_rooms USING (bron, device_id)
