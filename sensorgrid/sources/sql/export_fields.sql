-- Per record and declared column, its text; null if it is absent or spells a missing value.
-- uses: export_lines, declared_columns
WITH bound AS (
    SELECT record.* EXCLUDE (fields), declared_columns.* EXCLUDE (bron),
           record.fields[list_position(head.fields, column_name)] AS field,
           len(record.fields) <> len(head.fields) OR len(string_split(record.raw_line, '"')) % 2 = 0 AS is_malformed
    FROM export_lines AS record
    JOIN export_lines AS head ON head.export_id = record.export_id AND head.line_no = 1
    JOIN declared_columns ON declared_columns.bron = record.bron
    WHERE record.is_record
)
SELECT *, CASE WHEN lower(field) NOT IN ('', 'null', 'na', 'nan') THEN field END AS content FROM bound
