-- uses: bucket_values
WITH features AS (
    SELECT *, unnest(range(13))::INT AS lag_buckets FROM bucket_values
    WHERE measure_name IN ('delta_t', 'aantal_personen', 'air_temperature', 'brightness_east') AND value IS NOT NULL
)
SELECT f.room, f.measure_name AS feature_name, t.measure_name AS target_name, lag_buckets, count(*) AS n_pairs,
       CASE WHEN min(f.value) < max(f.value) AND min(t.value) < max(t.value)
            THEN corr(f.value, t.value) END AS correlation
FROM features AS f JOIN bucket_values AS t ON t.room = f.room AND t.ts = f.ts + to_minutes(10 * lag_buckets)
WHERE t.bron = 'klimaat' AND t.measure_name IN ('temperatuur', 'co2') AND t.value IS NOT NULL
GROUP BY ALL
