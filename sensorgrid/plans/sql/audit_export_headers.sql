-- uses: export_lines, declared_columns
WITH files AS (
    SELECT export_id, bron, count(*) FILTER (is_record) AS n_records,
           coalesce(any_value(fields) FILTER (line_no = 1 AND raw_line <> ''), []) AS found,
           coalesce((SELECT list(column_name ORDER BY place) FROM declared_columns AS d WHERE d.bron = l.bron), [])
               AS declared
    FROM export_lines AS l GROUP BY export_id, bron
), placed AS (
    SELECT *, [list_position(found, c) FOR c IN declared IF list_contains(found, c)] AS places FROM files
)
SELECT export_id, bron, n_records,
       coalesce(array_to_string(list_sort([c FOR c IN declared IF NOT list_contains(found, c)]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_sort([c FOR c IN list_distinct(found)
                                           IF NOT list_contains(declared, c)]), ','), '')
           AS extra_columns,
       places <> list_sort(places) AS is_reordered
FROM placed
