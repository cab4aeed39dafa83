-- uses: device_activity
SELECT * EXCLUDE (silence), floor(silence / 60)::INT AS silent_minutes, silence > 1800 AS is_silent
FROM (
    SELECT *, greatest(epoch((SELECT list_min(max(last_ts, 2)) FROM device_activity) - last_ts), 0) AS silence
    FROM device_activity
)
