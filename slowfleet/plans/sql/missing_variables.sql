-- uses: profiled_servers
SELECT needed.* FROM (
    SELECT collection_id, unnest(['version', 'innodb_version']) AS name, 'ERROR' AS severity FROM profiled_servers
    UNION ALL
    SELECT collection_id, unnest([
        if(major_version = '8.0', 'transaction_isolation', 'tx_isolation'), 'tmp_table_size', 'max_heap_table_size',
        'sort_buffer_size', 'join_buffer_size', 'max_sort_length', 'optimizer_switch', 'long_query_time',
        'min_examined_row_limit', 'log_output', 'slow_query_log_file', 'innodb_stats_on_metadata',
        'innodb_stats_persistent', 'innodb_stats_auto_recalc', 'innodb_stats_include_delete_marked',
        'innodb_stats_method', 'innodb_stats_persistent_sample_pages', 'innodb_stats_transient_sample_pages'
    ]), 'ERROR' FROM profiled_servers WHERE supported
    UNION ALL
    SELECT collection_id, unnest(['innodb_stats_traditional', 'use_stat_tables']), 'ERROR'
    FROM profiled_servers WHERE supported AND own_statistics
    UNION ALL
    SELECT collection_id, unnest([
        'query_cache_type', 'query_cache_size', 'query_cache_limit', 'innodb_stats_sample_pages', 'slow_query_log',
        'log_slow_admin_statements', 'log_slow_slave_statements'
    ]), 'WARN' FROM profiled_servers WHERE supported
    UNION ALL
    SELECT collection_id, 'show_compatibility_56', 'WARN' FROM profiled_servers WHERE major_version = '5.7'
) needed
ANTI JOIN scan_variables USING (collection_id, name)
