-- uses: room_values, timetable
SELECT t.room, lesson_start, lesson_end, count(value) AS n_readings, avg(value) AS mean_persons,
       max(value) AS peak_persons, avg(value) < 1 AS is_no_show
FROM timetable AS t
LEFT JOIN (FROM room_values WHERE measure_name = 'aantal_personen') AS v
    ON v.room = t.room AND tijdstip >= lesson_start AND tijdstip < lesson_end
GROUP BY ALL
