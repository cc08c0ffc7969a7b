-- uses: profiled_servers
SELECT collection_id,
    CASE WHEN settings['innodb_stats_persistent'] = '1' THEN 'persistent'
         WHEN is_mariadb AND settings['innodb_stats_traditional'] = '1' THEN 'dynamic'
         WHEN is_mariadb THEN 'unreported' ELSE 'transient' END AS mode,
    CASE WHEN mode IN ('persistent', 'transient') THEN TRY_CAST(
        regexp_extract(settings['innodb_stats_' || mode || '_sample_pages'], '^ *([0-9]+) *$', 1) AS BIGINT
    ) END AS sample_pages
FROM profiled_servers WHERE supported
