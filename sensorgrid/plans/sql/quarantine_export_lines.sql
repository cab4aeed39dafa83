-- uses: export_records
SELECT export_id, line_no, bron, reason, raw_line FROM export_records WHERE reason IS NOT NULL
