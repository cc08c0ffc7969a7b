-- uses: query_digest, sanitize_plan_files
SELECT digest.collection_id, query_id, fingerprint, query_count, time_rank, masked_text AS masked_plan
FROM query_digest digest
LEFT JOIN sanitize_plan_files masked ON masked.collection_id = digest.collection_id AND file_name = query_id || '.txt'
