WITH marked AS (
    SELECT *, (tijdstip <= lag(tijdstip) OVER (PARTITION BY sensor_id ORDER BY tijdstip, id) + INTERVAL 30 MINUTE)
              IS NOT TRUE AS is_break
    FROM klimaat WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, min(tijdstip) AS session_start, max(tijdstip) AS session_end, count(*) AS n_readings
FROM (SELECT *, count_if(is_break) OVER (PARTITION BY sensor_id ORDER BY tijdstip, id) AS session_no FROM marked)
GROUP BY sensor_id, session_no
