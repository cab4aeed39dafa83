-- uses: bucket_values, timetable, seasons
WITH sessions AS (
    SELECT room, lesson_start, max(lesson_end) AS lesson_end, strftime(lesson_start, '%u %H:%M') AS slot
    FROM timetable WHERE lesson_end <= lesson_start + INTERVAL 8 HOUR GROUP BY room, lesson_start
), counted AS (
    SELECT s.room, lesson_start, slot, split = 'train' AS is_training,
           median(least(greatest(value, 0), 500)) AS persons
    FROM sessions AS s
    JOIN bucket_values AS b ON b.room = s.room AND ts >= lesson_start AND ts < lesson_end
    JOIN seasons ON ts::DATE BETWEEN first_day AND last_day
    WHERE measure_name = 'aantal_personen' AND value IS NOT NULL
    GROUP BY ALL
), held AS (
    FROM counted WHERE is_training AND persons >= 1
), learned AS (
    SELECT *,
           (SELECT count(*) FROM held WHERE room = s.room AND slot = s.slot) AS n_learned,
           (SELECT sum(persons) FROM held WHERE room = s.room AND slot = s.slot) AS total,
           coalesce((SELECT avg(persons) FROM held WHERE room = s.room), (SELECT avg(persons) FROM held)) AS usual
    FROM sessions AS s JOIN seasons ON split <> 'train' AND lesson_start::DATE BETWEEN first_day AND last_day
)
SELECT room, lesson_start, lesson_end, split, n_learned,
       (coalesce(total, 0) + usual / 2) / (n_learned + 0.5) AS class_size, persons
FROM learned LEFT JOIN (FROM counted WHERE NOT is_training) USING (room, lesson_start)
