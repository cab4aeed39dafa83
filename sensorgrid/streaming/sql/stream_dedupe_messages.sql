SELECT id, radiator_id, msg_timestamp, tijdstip, CASE WHEN isfinite(delta_t) THEN delta_t END AS delta_t,
       count(*) OVER copies AS n_copies
FROM radiatoren
WINDOW copies AS (PARTITION BY coalesce(radiator_id || '@' || msg_timestamp, id::VARCHAR))
QUALIFY id = min(id) OVER copies
