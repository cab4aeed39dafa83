-- uses: forecast_minutes
SELECT forecast_id, minute_epoch, timezone(timezone, to_timestamp(minute_epoch)) AS ts,
       apparent_temperature, precipitation
FROM forecast_minutes
