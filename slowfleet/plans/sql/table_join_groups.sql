-- uses: event_tables
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.collection_id, [a.db, a.table_name] AS near, [b.db, b.table_name] AS far
    FROM event_tables a JOIN event_tables b USING (event_id)
    WHERE a.db IS NOT NULL AND b.db IS NOT NULL
), reached AS (
    FROM links
    UNION
    SELECT reached.collection_id, reached.near, links.far
    FROM reached JOIN links ON links.collection_id = reached.collection_id AND links.near = reached.far
)
SELECT collection_id, near[1] AS db, near[2] AS table_name, min(far)[1] AS group_db, min(far)[2] AS group_table,
    count(*) AS group_size
FROM reached
GROUP BY collection_id, near
