-- Each known climate value beside the one some buckets later in the same split.
-- uses: horizon_targets, bucket_values
SELECT room, ts, horizon, split, measure_name AS target_name, value AS current_value,
       if(measure_name = 'co2', target_co2, target_temperatuur) AS actual
FROM horizon_targets JOIN bucket_values USING (room, ts)
WHERE bron = 'klimaat' AND measure_name IN ('temperatuur', 'co2') AND value IS NOT NULL AND actual IS NOT NULL
