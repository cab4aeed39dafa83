-- uses: measure_values
SELECT bron, id, measure_name, device_id, tijdstip, value AS bad_value, if(value < 0, 'below', 'above') AS violation
FROM measure_values
WHERE measure_name IN ('relatieve_vochtigheid', 'positie_kraan', 'aanvoersnelheid', 'afvoersnelheid', 'rel_vochtigheid',
                       'vochtigheid', 'relative_humidity') AND value NOT BETWEEN 0 AND 100
   OR measure_name = 'aantal_personen' AND value < 0
   OR measure_name = 'raamopen' AND value NOT BETWEEN 0 AND 1
