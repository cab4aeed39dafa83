-- uses: export_records, bridge_rows
SELECT bron, lokaal_naam, device_id, count(*) = count(export_id) AS is_new, count(DISTINCT export_id) AS n_files
FROM (
    SELECT bron, lokaal_naam, device_id, NULL AS export_id FROM bridge_rows
    UNION ALL
    SELECT bron[9:], cells['lokaal_naam'], device_id, export_id FROM export_records
    WHERE bron LIKE 'lokalen%' AND reason IS NULL
)
GROUP BY ALL
