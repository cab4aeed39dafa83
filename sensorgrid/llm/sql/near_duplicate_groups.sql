-- uses: near_duplicate_links
SELECT doc_id, n_shingles, component_id FROM near_duplicate_links
