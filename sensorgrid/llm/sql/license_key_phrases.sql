-- uses: document_words
WITH places AS (
    SELECT row_no, start, CASE
        WHEN word = 'cc' AND second = 'by' THEN 'cc-by'
        WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
        WHEN word = 'all' AND second = 'rights' AND third = 'reserved' THEN 'reserved'
    END AS label
    FROM (SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word, unnest(words[2:]) AS second,
                 unnest(words[3:]) AS third
          FROM document_words)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (row_no)
GROUP BY row_no, doc_id, n_words
