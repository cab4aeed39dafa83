-- uses: room_values, seasons
WITH sides AS (
    SELECT room, measure_name, value, split = 'train' AS is_train,
           unnest(if(split = 'train', ['valid1', 'valid2'], [split])) AS compared
    FROM room_values JOIN seasons ON tijdstip::DATE BETWEEN first_day AND last_day
    WHERE bron = 'klimaat' AND value IS NOT NULL
), shares AS (
    SELECT *, count_if(is_train) OVER up_to / count_if(is_train) OVER whole
              - count_if(NOT is_train) OVER up_to / count_if(NOT is_train) OVER whole AS difference
    FROM sides
    WINDOW whole AS (PARTITION BY room, measure_name, compared),
           up_to AS (PARTITION BY room, measure_name, compared ORDER BY value)
)
SELECT room, measure_name, compared AS split, count(*) FILTER (is_train) AS n_train,
       count(*) FILTER (NOT is_train) AS n_valid, avg(value) FILTER (is_train) AS mean_train,
       avg(value) FILTER (NOT is_train) AS mean_valid, max(abs(difference)) AS ks_distance
FROM shares GROUP BY room, measure_name, compared HAVING n_train > 0 AND n_valid > 0
