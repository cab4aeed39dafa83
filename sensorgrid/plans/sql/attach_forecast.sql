-- uses: readings, known_forecasts
WITH requests AS (
    SELECT DISTINCT device_id AS site, ts, unnest(range(1, 13))::INT AS horizon
    FROM readings WHERE bron = 'weather' AND device_id IS NOT NULL
)
SELECT * FROM requests LEFT JOIN known_forecasts USING (site, ts, horizon)
