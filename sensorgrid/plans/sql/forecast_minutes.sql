-- Every minute of every forecast up to its last point.
-- uses: forecast_entries
SELECT *, unnest(range(step_epoch, step_epoch + if(is_last, 60, step_seconds), 60)) AS minute_epoch
FROM forecast_entries
