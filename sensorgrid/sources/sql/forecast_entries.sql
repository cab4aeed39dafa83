-- The entries of the well-formed forecast blocks.
WITH entries AS (
    SELECT * EXCLUDE (apparent_temperature, precipitation), unnest(range(len(precipitation)))::INT AS step_no,
           unnest(apparent_temperature) AS felt, unnest(precipitation) AS rain
    FROM (SELECT DISTINCT * FROM forecast_blocks)
    WHERE timezone IN (SELECT name FROM pg_timezone_names())
      AND start_epoch > 0 AND start_epoch % 60 = 0 AND step_seconds > 0 AND step_seconds % 60 = 0
      AND len(precipitation) > 0 AND len(precipitation) = len(apparent_temperature)
      AND len(precipitation) * step_seconds = end_epoch - start_epoch
)
SELECT forecast_id, site, issued_at, timezone, start_epoch, step_seconds, step_no,
       start_epoch + step_no * step_seconds AS step_epoch, step_epoch + step_seconds = end_epoch AS is_last,
       CASE WHEN isfinite(felt) THEN felt END AS apparent_temperature,
       CASE WHEN isfinite(rain) THEN rain END AS precipitation
FROM entries
