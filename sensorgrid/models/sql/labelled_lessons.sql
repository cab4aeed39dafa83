-- The lessons with a CO2 value, and whether it was ever too high.
-- uses: timetable, climate_buckets, seasons
SELECT room, lesson_start, lesson_end, split, max(co2) > 1000 AS is_too_high
FROM timetable JOIN climate_buckets USING (room) JOIN seasons ON lesson_start::DATE BETWEEN first_day AND last_day
WHERE ts >= lesson_start AND ts < lesson_end AND co2 IS NOT NULL GROUP BY ALL
