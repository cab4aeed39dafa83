-- uses: bucket_values, seasons
WITH counts AS (
    SELECT room, ts, value FROM bucket_values WHERE measure_name = 'aantal_personen'
), grid AS (
    SELECT room, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts FROM counts GROUP BY room
)
SELECT room, ts, split,
       coalesce(value, avg(value) FILTER (split = 'train') OVER (PARTITION BY room)) AS aantal_personen,
       value IS NULL AND aantal_personen IS NOT NULL AS is_filled
FROM grid LEFT JOIN counts USING (room, ts) JOIN seasons ON ts::DATE BETWEEN first_day AND last_day
