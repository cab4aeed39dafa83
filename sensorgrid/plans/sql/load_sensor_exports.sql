-- uses: export_records, declared_columns
SELECT export_id, line_no, column_name AS measure_name, bron, TRY_CAST(cells['id'] AS BIGINT) AS id, device_id,
       TRY_CAST(cells['tijdstip'] AS TIMESTAMP) AS tijdstip,
       TRY_CAST(cells['msg_timestamp'] AS BIGINT) AS msg_timestamp,
       CASE data_type WHEN 'VARCHAR' THEN NULL WHEN 'BOOLEAN' THEN TRY_CAST(cells[column_name] AS BOOLEAN)::FLOAT
            ELSE TRY_CAST(cells[column_name] AS FLOAT) END AS number_value,
       CASE data_type WHEN 'VARCHAR' THEN cells[column_name] END AS text_value
FROM export_records JOIN declared_columns USING (bron)
WHERE reason IS NULL AND place > 4
