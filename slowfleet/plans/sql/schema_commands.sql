-- uses: event_tables
SELECT DISTINCT collection_id, db, table_name,
    concat('SHOW CREATE TABLE ', '`' || replace(db, '`', '``') || '`.', '`' || replace(table_name, '`', '``') || '`\G')
        AS command_text
FROM event_tables
