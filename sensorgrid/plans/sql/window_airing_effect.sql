-- uses: room_values, climate_buckets
WITH opened AS (
    SELECT *, ts - to_minutes(10 * row_number() OVER (PARTITION BY room ORDER BY ts)) AS spell
    FROM (SELECT DISTINCT room, ts FROM room_values WHERE measure_name = 'raamopen' AND value = 1)
), spells AS (
    SELECT room, min(ts) AS spell_start, max(ts) + INTERVAL 10 MINUTE AS spell_end FROM opened GROUP BY room, spell
)
SELECT spells.*, aired.co2 - closed.co2 AS co2_change, aired.temperatuur - closed.temperatuur AS temperatuur_change
FROM spells
LEFT JOIN climate_buckets AS closed ON closed.room = spells.room AND closed.ts = spell_start - INTERVAL 10 MINUTE
LEFT JOIN climate_buckets AS aired ON aired.room = spells.room AND aired.ts = spell_end - INTERVAL 10 MINUTE
