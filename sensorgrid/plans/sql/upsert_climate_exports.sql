-- uses: export_records
WITH winners AS (
    SELECT TRY_CAST(cells['id'] AS BIGINT) AS id, * FROM export_records WHERE bron = 'klimaat' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
)
SELECT id, device_id AS sensor_id, cells['tijdstip']::TIMESTAMP AS tijdstip,
       cells['msg_timestamp']::BIGINT AS msg_timestamp, cells['temperatuur']::FLOAT AS temperatuur,
       cells['relatieve_vochtigheid']::FLOAT AS relatieve_vochtigheid, cells['co2']::FLOAT AS co2,
       CASE WHEN id IN (SELECT id FROM klimaat) THEN 'replaced' ELSE 'inserted' END AS origin, export_id
FROM winners
UNION ALL
SELECT id, sensor_id, tijdstip, msg_timestamp, nullif(temperatuur, 'NaN'), nullif(relatieve_vochtigheid, 'NaN'),
       nullif(co2, 'NaN'), 'kept', NULL
FROM klimaat ANTI JOIN winners USING (id)
