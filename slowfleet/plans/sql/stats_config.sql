-- uses: profiled_servers
SELECT collection_id, position, name, settings[name] AS value
FROM (
    SELECT *, unnest(range(1, 11))::INT AS position, unnest([
        'innodb_stats_persistent', 'innodb_stats_auto_recalc', 'innodb_stats_include_delete_marked',
        'innodb_stats_method', 'innodb_stats_on_metadata', 'innodb_stats_persistent_sample_pages',
        'innodb_stats_sample_pages', 'innodb_stats_transient_sample_pages', 'innodb_stats_traditional',
            'use_stat_tables'
    ]) AS name
    FROM profiled_servers WHERE supported
)
WHERE position <= 8 OR own_statistics
