-- Each forecast temperature that lay ahead when issued, beside the mean that was measured during its step.
-- uses: forecast_entries
WITH entries AS (
    SELECT *, timezone('Europe/Brussels', to_timestamp(step_epoch)) AS ts,
           step_epoch * 1000000 - epoch_us(issued_at) AS lead_micros
    FROM forecast_entries WHERE apparent_temperature IS NOT NULL
)
SELECT entries.site, forecast_id, step_no, ts, (lead_micros // 3600000000)::INT AS lead_hours,
       apparent_temperature::DOUBLE AS forecast, avg(air_temperature::DOUBLE) AS actual, count(*) AS n_values
FROM entries JOIN weather ON weather.site = entries.site AND tijdstip >= ts AND tijdstip < ts + to_seconds(step_seconds)
WHERE lead_micros >= 0 AND isfinite(air_temperature)
GROUP BY ALL
