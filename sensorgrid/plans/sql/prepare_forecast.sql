-- uses: forecast_minutes
WITH kept AS (
    SELECT *, epoch_us(issued_at) // 600000000 * 600 AS asked_from FROM forecast_minutes
    WHERE step_epoch + step_seconds > asked_from AND step_epoch <= asked_from + 7200
    QUALIFY minute_epoch <= max(step_epoch) OVER (PARTITION BY forecast_id)
), bucketed AS (
    SELECT *, minute_epoch // 600 * 600 AS bucket_epoch FROM kept
)
SELECT forecast_id, bucket_epoch, site, timezone(timezone, to_timestamp(bucket_epoch)) AS ts,
       avg(apparent_temperature::DOUBLE) AS apparent_temperature, avg(precipitation::DOUBLE) AS precipitation
FROM bucketed GROUP BY ALL
