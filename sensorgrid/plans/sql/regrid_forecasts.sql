-- uses: forecast_minutes
WITH placed AS (
    SELECT *, unnest([10, 30, 60]) AS width_minutes,
           epoch(timezone(timezone, timezone(timezone, to_timestamp(start_epoch))::DATE::TIMESTAMP))::BIGINT AS midnight
    FROM forecast_minutes
)
SELECT forecast_id, width_minutes, minute_epoch - (minute_epoch - midnight) % (width_minutes * 60) AS bucket_epoch,
       count(*)::INT AS n_minutes,
       avg(apparent_temperature::DOUBLE) AS apparent_temperature, avg(precipitation::DOUBLE) AS precipitation
FROM placed GROUP BY ALL
