-- uses: room_values, timetable
WITH states AS (
    SELECT v.room, ts, bool_or(value > 0) AS is_running, count(lesson_start) > 0 AS is_needed,
           bool_or(lesson_start <= ts) AS in_lesson
    FROM (FROM room_values WHERE measure_name = 'aanvoersnelheid' AND value IS NOT NULL) AS v
    LEFT JOIN timetable AS t ON t.room = v.room AND lesson_end > ts AND lesson_start <= ts + INTERVAL 4 HOUR
    GROUP BY v.room, ts
)
SELECT room, ts::DATE AS day_date, 10 * count(*) AS known_minutes, 10 * count(*) FILTER (is_running) AS running_minutes,
       10 * count(*) FILTER (is_running AND NOT is_needed) AS idle_minutes,
       10 * count(*) FILTER (in_lesson AND NOT is_running) AS unventilated_minutes
FROM states GROUP BY room, day_date
