WITH RECURSIVE view_texts AS (
    SELECT DISTINCT collection_id, db, table_name, ddl AS sql_text FROM table_definitions
    WHERE ddl LIKE 'CREATE ALGORITHM%'
), direct_reads AS MATERIALIZED (
    SELECT collection_id, {'db': db, 'table_name': table_name} AS reader, unnest(${tables_of_blanked_text}) AS target
    FROM (SELECT *, ${blanked_text} AS blanked_text FROM view_texts)
), reached AS (
    SELECT *, [target] AS visited FROM direct_reads
    UNION
    SELECT reached.collection_id, reached.reader, step.target, list_append(visited, step.target)
    FROM reached JOIN direct_reads step ON step.collection_id = reached.collection_id AND step.reader = reached.target
    WHERE NOT list_contains(visited, step.target)
)
SELECT reached.collection_id, reader.db AS db, reader.table_name AS view_name, target.db AS base_db,
    target.table_name AS base_table, min(len(visited))::INT AS depth, ddl IS NOT NULL AS has_definition
FROM reached
LEFT JOIN table_definitions defined
    ON defined.collection_id = reached.collection_id AND defined.db = target.db
        AND defined.table_name = target.table_name
WHERE NOT coalesce(ddl LIKE 'CREATE ALGORITHM%', false)
GROUP BY ALL
