-- uses: climate_buckets, timetable
SELECT b.room, ts, co2, count(lesson_start) > 0 AS has_lesson_ahead,
       min(if(lesson_start <= ts, 0, floor(epoch(lesson_start - ts) / 60)))::INT AS minutes_to_lesson
FROM climate_buckets AS b
LEFT JOIN timetable AS t ON t.room = b.room AND lesson_end > ts AND lesson_start <= ts + INTERVAL 4 HOUR
GROUP BY b.room, ts, co2
