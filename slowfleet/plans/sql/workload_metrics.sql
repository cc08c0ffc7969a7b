-- uses: profiled_servers, scan_counters
SELECT collection_id,
    round_even((1 - coalesce(c['innodb_buffer_pool_reads'] / nullif(c['innodb_buffer_pool_read_requests'], 0), 0))
        * 100 * 100, 0) / 100 AS bufferpool_hit_ratio,
    round_even((1 - coalesce(c['key_reads'] / nullif(c['key_read_requests'], 0), 0)) * 100 * 100, 0) / 100
        AS key_cache_hit_ratio,
    coalesce(round_even(c['innodb_log_waits'] / uptime * 100, 0) / 100, 0) AS idb_log_waits_per_sec,
    coalesce(round_even(c['sort_merge_passes'] / uptime * 100, 0) / 100, 0) AS sort_merge_passes_per_sec,
    coalesce(round_even(c['created_tmp_disk_tables'] / nullif(c['created_tmp_tables'], 0) * 100, 0), 0)
        AS tmp_tables_on_disk_perc,
    coalesce(round_even(selects / uptime * 100, 0) / 100, 0) AS select_rate,
    coalesce(round_even(list_sum([c[p || 'insert'], c[p || 'insert_select']]) / uptime * 100, 0) / 100, 0)
        AS insert_rate,
    coalesce(round_even(list_sum([c[p || 'delete'], c[p || 'delete_multi']]) / uptime * 100, 0) / 100, 0)
        AS delete_rate,
    coalesce(round_even(list_sum([c[p || 'update'], c[p || 'update_multi']]) / uptime * 100, 0) / 100, 0)
        AS update_rate,
    coalesce(round_even(c['qcache_hits'] / nullif(selects, 0) * 100, 0), 0) AS qchit_ratio
FROM (
    SELECT collection_id, c, nullif(c['uptime'], 0) AS uptime,
        if(counter_source = 'performance_schema', 'statement/sql/', 'com_') AS p,
        if(counter_source = 'performance_schema',
            c['statement/sql/select'] + c['qcache_hits'], list_sum([c['com_select'], c['qcache_hits']])) AS selects
    FROM profiled_servers
    LEFT JOIN (
        SELECT collection_id, map_from_entries(list((name, value))) AS c FROM scan_counters GROUP BY ALL
    ) USING (collection_id)
    WHERE supported
)
