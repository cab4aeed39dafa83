-- uses: bridge_matches, device_activity
SELECT bron, device_id, room, site, count(DISTINCT lokaal_naam) AS n_names, min(lokaal_naam) AS first_name,
       coalesce(max(n_readings), 0) AS n_readings
FROM bridge_matches LEFT JOIN device_activity USING (bron, device_id) GROUP BY ALL
