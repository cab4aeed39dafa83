SELECT id, raam_id, tijdstip, coalesce(flag, meaning) AS raamopen,
       CASE WHEN flag IS NOT NULL THEN 'flag' WHEN meaning IS NOT NULL THEN 'text' ELSE 'none' END AS origin,
       (flag <> meaning) IS TRUE AS is_conflict
FROM (
    SELECT *, raamopen::INT AS flag,
           CASE lower(trim(raamstand, ' ')) WHEN 'open' THEN 1 WHEN 'dicht' THEN 0 END AS meaning
    FROM ramen
)
