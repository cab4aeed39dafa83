-- Every line of every delivered file, split into unquoted fields.
WITH files AS (
    SELECT export_id, bron, exported_at,
           regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^' || chr(65279), ''), '\r?\n') AS lines
    FROM csv_exports
), numbered AS (
    SELECT export_id, bron, exported_at, lines[1] AS header_line,
           unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
    FROM files
)
SELECT *, raw_line NOT IN ('', header_line) AS is_record,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(raw_line || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS fields
FROM numbered
