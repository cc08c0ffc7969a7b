-- uses: definition_lines
WITH RECURSIVE cascades AS MATERIALIZED (
    SELECT DISTINCT collection_id, [coalesce(nullif(named.db, ''), db), named.name] AS parent, [db, table_name] AS child
    FROM (
        SELECT *, regexp_extract(line, ' REFERENCES (?:`([^`]+)`\.)?`([^`]+)`.* ON DELETE CASCADE', ['db', 'name'])
            AS named
        FROM definition_lines WHERE ltrim(line, ' ') LIKE 'CONSTRAINT %'
    )
    WHERE named.name <> ''
), reached AS (
    SELECT *, [child] AS visited FROM cascades
    UNION
    SELECT reached.collection_id, reached.parent, step.child, list_append(visited, step.child)
    FROM reached JOIN cascades step ON step.collection_id = reached.collection_id AND step.parent = reached.child
    WHERE NOT list_contains(visited, step.child)
)
SELECT collection_id, parent[1] AS db, parent[2] AS table_name, child[1] AS reached_db, child[2] AS reached_table,
    min(len(visited))::INT AS depth
FROM reached WHERE parent <> child
GROUP BY ALL
