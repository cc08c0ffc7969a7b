-- uses: profiled_servers
SELECT collection_id,
    coalesce(settings['slow_query_log'] = '1', false) AS enabled,
    TRY_CAST(regexp_extract(settings['long_query_time'], '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS long_query_time,
    settings['log_slow_admin_statements'] <> '0' AS logs_admin,
    settings['log_slow_slave_statements'] <> '0' AS logs_replica,
    TRY_CAST(regexp_extract(settings['min_examined_row_limit'], '^ *([0-9]+) *$', 1) AS BIGINT) AS min_examined_rows,
    settings['log_output'] AS log_output,
    settings['slow_query_log_file'] AS log_path
FROM profiled_servers
