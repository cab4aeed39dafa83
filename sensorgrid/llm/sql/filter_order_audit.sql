-- Every order is really run over every document.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), screened AS MATERIALIZED (
    SELECT part, concat(
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole) THEN 'C' END,
               CASE WHEN regexp_matches(whole, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY whole) THEN 'E' END) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
           CASE WHEN contains(failed, filter_order[1]) THEN 1 WHEN contains(failed, filter_order[2]) THEN 2
                WHEN contains(failed, filter_order[3]) THEN 3 WHEN contains(failed, filter_order[4]) THEN 4
                WHEN contains(failed, filter_order[5]) THEN 5 ELSE 6 END AS removed_at
    FROM screened, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (removed_at = step AND is_good) AS good_lost,
           count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
