-- uses: valid_statements
SELECT collection_id, log_path, size_bytes, coalesce(counted, 0) AS statement_count,
    CASE WHEN size_bytes IS NULL THEN 'missing' WHEN counted IS NULL THEN 'empty' ELSE 'ok' END AS status,
    coalesce(size_bytes > 1073741824, false) AS oversize, (size_bytes::HUGEINT * 100 // 1073741824) / 100 AS size_gib
FROM collection_runs
LEFT JOIN (
    FROM log_files WHERE size_bytes IS NOT NULL QUALIFY row_number() OVER (PARTITION BY collection_id ORDER BY attempt) = 1
) USING (collection_id)
LEFT JOIN (SELECT collection_id, count(*) AS counted FROM valid_statements GROUP BY ALL) USING (collection_id)
