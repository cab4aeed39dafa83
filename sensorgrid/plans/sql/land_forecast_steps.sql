-- uses: forecast_entries
SELECT forecast_id, step_no, site, step_epoch, timezone(timezone, to_timestamp(step_epoch)) AS ts,
       apparent_temperature, precipitation
FROM forecast_entries
