-- uses: definition_lines, consecutive_runs
WITH cleaned AS (
    SELECT collection_id AS source_id, db, table_name,
        regexp_replace(trim(regexp_replace(line, ' AUTO_INCREMENT=[0-9]+', '', 'g'), ' '), ',$', '') AS line
    FROM definition_lines
), sides AS (
    SELECT collection_id, previous_id, db, table_name, line, source_id = collection_id AS is_later
    FROM (SELECT *, unnest([collection_id, previous_id]) AS source_id FROM consecutive_runs)
    JOIN cleaned USING (source_id)
    QUALIFY count(DISTINCT is_later) OVER (PARTITION BY collection_id, db, table_name) = 2
)
SELECT collection_id, db, table_name, line, previous_id, if(bool_or(is_later), 'added', 'removed') AS change
FROM sides WHERE line <> ''
GROUP BY collection_id, db, table_name, line, previous_id
HAVING count(DISTINCT is_later) = 1
