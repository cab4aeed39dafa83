-- How much and when each device reported.
-- uses: readings
SELECT bron, device_id, count(*) AS n_readings, min(tijdstip) AS first_ts, max(tijdstip) AS last_ts
FROM readings WHERE device_id IS NOT NULL GROUP BY ALL
