-- uses: forecast_entries
SELECT site, step_epoch, forecast_id, step_seconds, apparent_temperature, precipitation
FROM forecast_entries WHERE site IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, step_epoch ORDER BY issued_at DESC, forecast_id DESC) = 1
