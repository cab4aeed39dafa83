WITH marked AS (
    SELECT *, ([temperatuur, relatieve_vochtigheid, co2] = lag([temperatuur, relatieve_vochtigheid, co2]) OVER in_order
               AND tijdstip <= lag(tijdstip) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS is_break
    FROM klimaat
    WHERE sensor_id IS NOT NULL AND isfinite(temperatuur) AND isfinite(relatieve_vochtigheid) AND isfinite(co2)
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY tijdstip, id)
)
SELECT sensor_id, min(tijdstip) AS run_start, max(tijdstip) AS run_end, count(*) AS n_readings,
       temperatuur, relatieve_vochtigheid, co2
FROM (SELECT *, count_if(is_break) OVER (PARTITION BY sensor_id ORDER BY tijdstip, id) AS run FROM marked)
GROUP BY sensor_id, run, temperatuur, relatieve_vochtigheid, co2
HAVING run_end >= run_start + INTERVAL 30 MINUTE
