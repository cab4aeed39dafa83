-- All documents that share a shingle are compared in full.
-- uses: folded_documents
WITH RECURSIVE words AS (
    SELECT row_no, len(found) AS n_words, unnest(range(len(found))) AS place, unnest(found) AS word
    FROM (SELECT row_no, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS found FROM folded_documents)
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM (
        SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text,
                                          lead(word, 3) OVER in_text, lead(word, 4) OVER in_text) AS shingle
        FROM words WINDOW in_text AS (PARTITION BY row_no ORDER BY place) QUALIFY place = 0 OR place + 5 <= n_words)
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM members AS a JOIN members AS b USING (shingle) WHERE a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM folded_documents UNION SELECT other, doc_id FROM reached JOIN links USING (row_no)
), grouped AS (
    SELECT doc_id, (SELECT count(*) FROM members WHERE members.row_no = sets.row_no) AS n_shingles,
           (SELECT min(doc_id) FROM reached WHERE reached.row_no = sets.row_no) AS component_id
    FROM folded_documents AS sets
)
SELECT *, doc_id IS NOT DISTINCT FROM component_id AS kept FROM grouped
