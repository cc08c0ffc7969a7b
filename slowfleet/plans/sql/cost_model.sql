-- uses: profiled_servers
SELECT DISTINCT collection_id, cost_family, source_table, cost_fields
FROM (
    SELECT collection_id,
        CASE WHEN is_mariadb THEN 'mariadb' WHEN major_version = '5.6' THEN 'unsupported' ELSE 'mysql' END
            AS cost_family
    FROM profiled_servers WHERE supported
)
LEFT JOIN (
    FROM cost_rows WHERE cost_family = 'mariadb' OR cost_family = 'mysql'
        AND source_table IN ('engine_cost', 'server_cost')
) USING (collection_id, cost_family)
