-- One row per reading and numeric or boolean measure; value is null unless raw is finite.
-- uses: readings
WITH cells AS (
    SELECT 'klimaat' AS bron, id, measure_name, raw
    FROM klimaat UNPIVOT INCLUDE NULLS (raw FOR measure_name IN (temperatuur, relatieve_vochtigheid, co2))
    UNION ALL SELECT 'radiatoren', id, measure_name, raw
    FROM radiatoren UNPIVOT INCLUDE NULLS (
        raw FOR measure_name IN (COLUMNS(* EXCLUDE (id, radiator_id, tijdstip, msg_timestamp))))
    UNION ALL SELECT 'ventilatie', id, measure_name, raw
    FROM ventilatie UNPIVOT INCLUDE NULLS (
        raw FOR measure_name IN (COLUMNS(* EXCLUDE (id, ventilatie_id, tijdstip, msg_timestamp, modus))))
    UNION ALL SELECT 'personentellers', id, measure_name, raw
    FROM personentellers UNPIVOT INCLUDE NULLS (
        raw FOR measure_name IN (aantal_personen, temperatuur, vochtigheid, helderheid))
    UNION ALL SELECT 'weather', id, measure_name, raw
    FROM weather UNPIVOT INCLUDE NULLS (
        raw FOR measure_name IN (COLUMNS(* EXCLUDE (id, site, tijdstip, msg_timestamp, precipitation))))
    UNION ALL SELECT 'weather', id, 'precipitation', precipitation::FLOAT FROM weather
    UNION ALL SELECT 'ramen', id, 'raamopen', raamopen::FLOAT FROM ramen
)
SELECT readings.*, measure_name, raw, CASE WHEN isfinite(raw) THEN raw::DOUBLE END AS value
FROM readings JOIN cells USING (bron, id)
