-- uses: climate_buckets, timetable
WITH stuffy AS (
    SELECT DISTINCT room, lesson_end AS ended, co2 AS end_co2 FROM timetable JOIN climate_buckets USING (room)
    WHERE ts < lesson_end AND ts + INTERVAL 10 MINUTE >= lesson_end AND co2 > 1000
), followed_up AS (
    SELECT *, (SELECT min(ts) FROM climate_buckets AS b
               WHERE b.room = stuffy.room AND co2 <= 1000
                 AND ts BETWEEN ended AND ended + INTERVAL 4 HOUR) AS recovered_ts,
           EXISTS (FROM timetable AS t
                   WHERE t.room = stuffy.room AND lesson_start BETWEEN ended AND ended + INTERVAL 4 HOUR) AS is_followed
    FROM stuffy
)
SELECT room, ended AS lesson_end, end_co2, recovered_ts,
       floor(epoch(recovered_ts - ended) / 60)::INT AS recovery_minutes, is_followed
FROM followed_up
