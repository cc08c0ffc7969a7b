-- uses: missing_variables, log_coverage
SELECT collection_id, 'missing_setting' AS finding, name AS subject, severity FROM missing_variables
UNION ALL
SELECT collection_id, 'unsupported_version', major_version, 'ERROR'
FROM profiled_servers WHERE major_version IS NOT NULL AND NOT supported
UNION ALL
SELECT collection_id, finding, '', if(finding IN ('log_missing', 'no_queries'), 'ERROR', 'WARN')
FROM (
    SELECT collection_id, unnest([
        if(settings['slow_query_log'] IS DISTINCT FROM '1', 'slow_log_disabled', NULL),
        if(settings['innodb_stats_on_metadata'] = '1', 'stats_on_metadata', NULL),
        if(collection_id IN (SELECT collection_id FROM log_files WHERE attempt = 1 AND log_files.size_bytes IS NULL),
            'log_path_unreadable', NULL),
        CASE status WHEN 'missing' THEN 'log_missing' WHEN 'empty' THEN 'no_queries' END,
        if(oversize, 'log_oversize', NULL)
    ]) AS finding
    FROM profiled_servers JOIN log_coverage USING (collection_id)
    WHERE supported
)
WHERE finding IS NOT NULL
