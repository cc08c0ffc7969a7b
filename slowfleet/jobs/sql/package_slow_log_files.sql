-- uses: missing_variables, export_config_reports, digest_slow_log_files, sanitize_plan_files, cost_model
WITH outcomes AS (
    SELECT collection_id,
        CASE WHEN major_version IS NOT NULL AND NOT supported THEN 'unsupported'
             WHEN collection_id IN (SELECT collection_id FROM missing_variables WHERE severity = 'ERROR')
                 THEN 'missing_setting'
             WHEN collection_id NOT IN (SELECT collection_id FROM slow_log_chunks) THEN 'log_missing'
             WHEN collection_id NOT IN (SELECT collection_id FROM shaped_records) THEN 'no_queries'
             WHEN is_deferred THEN 'deferred' ELSE 'completed' END AS outcome
    FROM profiled_servers
), script AS (
    SELECT *, concat('`' || replace(db, '`', '``') || '`.', '`' || replace(table_name, '`', '``') || '`') AS entry,
        'SHOW CREATE TABLE ' || entry || '\G' AS command, row_number() OVER (PARTITION BY collection_id ORDER BY command) AS line_no
    FROM (
        SELECT DISTINCT collection_id, named.db AS db, named.table_name AS table_name
        FROM (SELECT collection_id, unnest(${tables_of_blanked_text}) AS named FROM shaped_records)
    )
), contents AS (
    SELECT collection_id, 'report' AS part, report || ':' || position AS item, csv_line AS content FROM export_config_reports
    UNION ALL SELECT collection_id, 'digest', query_id, query_count || ' ' || total_time_us FROM digest_slow_log_files
    UNION ALL SELECT collection_id, 'script', line_no::TEXT, command FROM script
    UNION ALL SELECT collection_id, 'table', line_no::TEXT, entry FROM script
    UNION ALL SELECT DISTINCT collection_id, 'definition', entry, ddl
        FROM script JOIN table_definitions USING (collection_id, db, table_name) JOIN outcomes USING (collection_id)
        WHERE ddl IS NOT NULL AND outcome = 'completed'
    UNION ALL SELECT collection_id, 'plan', file_name, masked_text FROM sanitize_plan_files
    UNION ALL SELECT collection_id, 'costs', '', count(source_table)::TEXT FROM cost_model GROUP BY collection_id
)
FROM contents WHERE collection_id IN (SELECT collection_id FROM outcomes WHERE outcome IN ('deferred', 'completed'))
UNION ALL SELECT collection_id, 'outcome', '', outcome FROM outcomes
