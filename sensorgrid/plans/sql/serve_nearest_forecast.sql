-- Every request is measured against every fresh block.
-- uses: forecast_entries, forecast_minutes
WITH places AS (
    SELECT DISTINCT forecast_id, issued_at, latitude, longitude FROM forecast_blocks
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), distances AS (
    SELECT a.forecast_id AS request_id, epoch_us(a.issued_at) // 600000000 * 600 AS asked_from,
           b.forecast_id AS source_id, b.issued_at AS source_issued_at,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
    FROM places AS a JOIN places AS b
      ON a.forecast_id <> b.forecast_id AND epoch_us(a.issued_at) - epoch_us(b.issued_at) BETWEEN 0 AND 3600000000
    WHERE b.forecast_id IN (SELECT forecast_id FROM forecast_entries)
), sources AS (
    SELECT * FROM (SELECT * FROM distances QUALIFY distance_km < min(distance_km) OVER (PARTITION BY request_id) + 1e-9)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY source_issued_at DESC, source_id DESC) = 1
), kept AS (
    SELECT *, minute_epoch // 600 * 600 AS bucket_epoch FROM sources JOIN forecast_minutes ON forecast_id = source_id
    WHERE step_epoch + step_seconds > asked_from AND step_epoch <= asked_from + 7200
    QUALIFY minute_epoch <= max(step_epoch) OVER (PARTITION BY request_id)
)
SELECT request_id, bucket_epoch, source_id, distance_km, timezone(timezone, to_timestamp(bucket_epoch)) AS ts,
       avg(apparent_temperature::DOUBLE) AS apparent_temperature, avg(precipitation::DOUBLE) AS precipitation
FROM kept GROUP BY ALL
