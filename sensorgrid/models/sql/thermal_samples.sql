-- The training samples of each room's thermal model.
-- uses: climate_buckets, bucket_values, seasons
SELECT b.room, air.value - b.temperatuur AS outside, heat.value AS radiator, b.aantal_personen AS persons,
       later.temperatuur - b.temperatuur AS change
FROM climate_buckets AS b
JOIN climate_buckets AS later ON later.room = b.room AND later.ts = b.ts + INTERVAL 10 MINUTE
JOIN bucket_values AS air ON air.room = b.room AND air.ts = b.ts AND air.measure_name = 'air_temperature'
JOIN bucket_values AS heat ON heat.room = b.room AND heat.ts = b.ts AND heat.measure_name = 'delta_t'
JOIN seasons ON split = 'train' AND b.ts::DATE >= first_day AND later.ts::DATE <= last_day
WHERE outside + radiator + persons + change IS NOT NULL
