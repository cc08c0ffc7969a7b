-- uses: plan_table_access, query_digest
SELECT *, row_number() OVER (PARTITION BY collection_id ORDER BY total_time_us DESC, query_id, table_name)::INT
    AS scan_rank
FROM (
    SELECT digest.collection_id, query_id, table_name, fingerprint, max(estimated_rows) AS estimated_rows, query_count,
        query_time_sum AS total_time_us
    FROM query_digest digest
    JOIN plan_table_access accesses ON accesses.collection_id = digest.collection_id AND file_name = query_id || '.txt'
    WHERE access_type = 'ALL' AND table_name NOT LIKE '<%'
    GROUP BY ALL
)
