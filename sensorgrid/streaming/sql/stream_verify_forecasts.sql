-- uses: forecast_pairs
SELECT forecast_id, step_no, site, ts, lead_hours, forecast::FLOAT AS apparent_temperature, actual, n_values,
       forecast - actual AS forecast_error
FROM forecast_pairs
