-- uses: folded_documents
SELECT row_no, doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents
