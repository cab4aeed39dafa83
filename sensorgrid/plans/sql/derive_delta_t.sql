SELECT id, radiator_id, tijdstip, coalesce(measured, derived) AS delta_t,
       CASE WHEN measured IS NOT NULL THEN 'measured' WHEN derived IS NOT NULL THEN 'derived' ELSE 'none' END AS origin,
       (abs(measured - derived) > 0.15) IS TRUE AS is_inconsistent
FROM (
    SELECT *, CASE WHEN isfinite(delta_t) THEN delta_t::DOUBLE END AS measured,
           CASE WHEN isfinite(aanvoer_temp) AND isfinite(retour_temp)
                THEN aanvoer_temp::DOUBLE - retour_temp END AS derived
    FROM radiatoren
)
