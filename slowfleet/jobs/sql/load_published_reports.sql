-- uses: general_info
SELECT collection_id, entries[1] AS version, entries[2] AS innodb_version, workload_metrics.* EXCLUDE (collection_id),
    entries[13] AS transaction_isolation, entries[14] AS innodb_stats_on_metadata, entries[15] AS query_cache_type,
    numbers[16] AS query_cache_size, numbers[17] AS query_cache_limit, numbers[18] AS tmp_table_size,
    numbers[19] AS max_heap_table_size, numbers[20] AS sort_buffer_size, numbers[21] AS join_buffer_size,
    numbers[22] AS max_sort_length
FROM (
    SELECT collection_id, list(nullif(value, 'NULL') ORDER BY position) AS entries,
        list(TRY_CAST(regexp_extract(value, '^ *([0-9]+) *$', 1) AS BIGINT) ORDER BY position) AS numbers
    FROM general_info GROUP BY ALL
)
JOIN workload_metrics USING (collection_id)
