-- uses: scan_variables
SELECT runs.*, settings,
    settings['version'] AS version,
    regexp_extract(settings['innodb_version'], '^[^.]*(\.[^.]*)?') AS major_version,
    coalesce(settings['version'] ILIKE '%mariadb%', false) AS is_mariadb,
    coalesce(major_version IN ('5.6', '5.7', '8.0', '10.4', '10.5', '10.6'), false) AS supported,
    CASE WHEN NOT supported THEN NULL
         WHEN major_version = '8.0' OR major_version = '5.7' AND settings['show_compatibility_56'] = '0'
         THEN 'performance_schema' ELSE 'information_schema' END AS counter_source,
    is_mariadb AND settings['innodb_stats_persistent'] IS DISTINCT FROM '1' AS own_statistics,
    coalesce(settings['innodb_stats_on_metadata'] = '1', false) AND schema_answer IS DISTINCT FROM 'Y' AS is_deferred
FROM collection_runs runs
LEFT JOIN (
    SELECT collection_id, map_from_entries(list((name, value))) AS settings FROM scan_variables GROUP BY ALL
) USING (collection_id)
