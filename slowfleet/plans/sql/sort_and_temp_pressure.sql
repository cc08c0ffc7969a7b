-- uses: workload_metrics, query_digest
SELECT collection_id,
    if(temporary_limit IS NULL OR heap_limit IS NULL, NULL, least(temporary_limit, heap_limit)) AS memory_table_limit,
    sort_buffer_size, tmp_tables_on_disk_perc, sort_merge_passes_per_sec, coalesce(shapes, 0) AS sorting_shapes,
    coalesce(time_us, 0)::BIGINT AS sorting_time_us, sorting_time_us / nullif(all_time_us, 0) AS sorting_share
FROM workload_metrics
JOIN (
    SELECT collection_id,
        TRY_CAST(regexp_extract(settings['tmp_table_size'], '^ *([0-9]+) *$', 1) AS BIGINT) AS temporary_limit,
        TRY_CAST(regexp_extract(settings['max_heap_table_size'], '^ *([0-9]+) *$', 1) AS BIGINT) AS heap_limit,
        TRY_CAST(regexp_extract(settings['sort_buffer_size'], '^ *([0-9]+) *$', 1) AS BIGINT) AS sort_buffer_size
    FROM profiled_servers
) USING (collection_id)
LEFT JOIN (
    SELECT collection_id, count(*) FILTER (sorts) AS shapes, sum(query_time_sum) FILTER (sorts) AS time_us,
        sum(query_time_sum) AS all_time_us
    FROM (SELECT *, fingerprint LIKE '% order by %' OR fingerprint LIKE '% group by %' AS sorts FROM query_digest)
    GROUP BY ALL
) USING (collection_id)
