SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM documents
