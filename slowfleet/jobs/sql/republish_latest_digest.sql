-- uses: query_digest
SELECT server_name, query_id, collection_id, fingerprint, query_count, query_time_sum AS total_time_us
FROM (
    FROM collection_runs QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY collected_at DESC,
        collection_id DESC) = 1
)
JOIN query_digest USING (collection_id)
