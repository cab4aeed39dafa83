SELECT id, naam AS room, sensor_id, tijdstip,
       CASE WHEN isfinite(temperatuur) THEN temperatuur END AS temperatuur,
       CASE WHEN isfinite(relatieve_vochtigheid) THEN relatieve_vochtigheid END AS relatieve_vochtigheid,
       CASE WHEN isfinite(co2) THEN co2 END AS co2
FROM klimaat JOIN lokalen_sensoren ON bron = 'klimaat' AND device_id = sensor_id JOIN lokalen ON naam = lokaal_naam
