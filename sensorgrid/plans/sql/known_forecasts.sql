-- For every bucket in a station's extent and each horizon, the newest forecast that was known and has a value.
-- uses: readings, forecast_entries
WITH grid AS (
    SELECT device_id AS site, unnest(generate_series(min(ts), max(ts), INTERVAL 10 MINUTE)) AS ts
    FROM readings WHERE bron = 'weather' GROUP BY device_id
), moments AS (
    -- The clocks change from 02:00 to 03:00, so that hour is counted on from the unambiguous one before it.
    SELECT *, if(hour(ts) = 2, epoch(timezone('Europe/Brussels', ts - INTERVAL 1 HOUR)) + 3600,
                 epoch(timezone('Europe/Brussels', ts)))::BIGINT AS instant, unnest(range(1, 13))::INT AS horizon
    FROM grid
), covered AS (
    SELECT *, unnest(range(step_epoch, step_epoch + step_seconds, 60)) AS target
    FROM forecast_entries WHERE apparent_temperature IS NOT NULL
)
SELECT moments.site, ts, horizon, forecast_id, apparent_temperature, precipitation
FROM moments JOIN covered ON covered.site = moments.site AND target = instant + 600 * horizon
WHERE epoch_us(issued_at) <= instant * 1000000
QUALIFY row_number() OVER (PARTITION BY moments.site, ts, horizon ORDER BY issued_at DESC, forecast_id DESC) = 1
