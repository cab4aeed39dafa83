WITH patterns AS (
    SELECT ventilatie_id, tijdstip, array_to_string([if(isfinite(value), '0', '1') FOR value IN [
        aanvoersnelheid, afvoersnelheid, aanvoer_temp, afvoer_temp, buiten_temp, co2, rel_vochtigheid, length(modus),
        filtertijd_resterend]], '') AS missing_pattern
    FROM ventilatie WHERE ventilatie_id IS NOT NULL
)
SELECT ventilatie_id, missing_pattern, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY ventilatie_id) AS share,
       min(tijdstip) AS first_ts, max(tijdstip) AS last_ts
FROM patterns GROUP BY ventilatie_id, missing_pattern
