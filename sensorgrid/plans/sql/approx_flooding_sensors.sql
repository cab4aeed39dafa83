SELECT sensor_id, count(*) AS approx_readings, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM klimaat WHERE sensor_id IS NOT NULL GROUP BY sensor_id QUALIFY approx_readings >= 0.075 * n_total
