-- The distinct lessons of each listed room.
SELECT DISTINCT naam AS room, lesson_start, lesson_end
FROM lessons JOIN lokalen ON contains(lower(lokaal_naam), lower(naam))
WHERE lesson_end > lesson_start
