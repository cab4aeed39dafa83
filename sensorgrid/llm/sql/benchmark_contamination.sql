-- uses: document_words, benchmark_words
WITH windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, words[start : start + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start FROM benchmark_words WHERE len(words) > 0)
), places AS (
    SELECT row_no, width, start, following[:width] AS passage FROM (
        SELECT row_no, start,
               list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
        FROM (SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word FROM document_words)
    ), (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS word_no FROM places NATURAL JOIN windows)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (row_no)
