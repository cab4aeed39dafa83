WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT row_no, start FROM (
        SELECT row_no, start, string_agg(word, ' ') OVER eight AS passage
        FROM (SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts)
        WINDOW eight AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        QUALIFY count(*) OVER eight = 8)
    QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(start, start + 8)) AS word_no FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
