-- Per record, why it cannot be loaded; null if it is sound. cells maps its declared columns to their texts.
-- uses: export_fields
SELECT export_id, line_no, bron, exported_at, raw_line,
       CASE WHEN bool_or(is_malformed) THEN 'malformed'
            WHEN bool_or(content IS NOT NULL AND NOT CASE data_type
                WHEN 'BIGINT' THEN regexp_full_match(content, '[+-]?\d+') AND TRY_CAST(content AS BIGINT) IS NOT NULL
                WHEN 'TINYINT' THEN regexp_full_match(content, '[+-]?\d+') AND TRY_CAST(content AS TINYINT) IS NOT NULL
                WHEN 'FLOAT' THEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(TRY_CAST(content AS FLOAT)) IS TRUE
                WHEN 'TIMESTAMP' THEN length(content) = 19 AND try_strptime(content, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                WHEN 'BOOLEAN' THEN lower(content) IN ('0', '1', 'true', 'false')
                ELSE true END) THEN 'bad_value'
            WHEN bool_or(is_key AND content IS NULL) THEN 'missing_key' END AS reason,
       max(CASE data_type WHEN 'BIGINT' THEN TRY_CAST(content AS BIGINT)::VARCHAR ELSE content END)
           FILTER (place = 2) AS device_id,
       map_from_entries(list((column_name, content))) AS cells
FROM export_fields GROUP BY export_id, line_no, bron, exported_at, raw_line
