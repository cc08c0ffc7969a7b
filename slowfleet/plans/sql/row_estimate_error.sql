-- uses: plan_table_access, query_digest, stats_sampling
SELECT mode, sample_pages, count(*) AS plan_count, quantile_disc(greatest(planned / seen, seen / planned), 0.5)
    AS median_error,
    quantile_disc(greatest(planned / seen, seen / planned), 0.95) AS p95_error
FROM (
    SELECT digest.collection_id, greatest(estimated_rows, 1) AS planned, greatest(rows_examined_median, 1) AS seen
    FROM query_digest digest
    JOIN (FROM plan_table_access QUALIFY count(*) OVER (PARTITION BY collection_id, file_name) = 1) accesses
        ON accesses.collection_id = digest.collection_id AND file_name = query_id || '.txt'
    WHERE estimated_rows IS NOT NULL AND rows_examined_median IS NOT NULL
)
JOIN stats_sampling USING (collection_id)
GROUP BY ALL
