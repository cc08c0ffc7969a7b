-- uses: event_tables
SELECT DISTINCT collection_id, query_id, db, table_name FROM event_tables
