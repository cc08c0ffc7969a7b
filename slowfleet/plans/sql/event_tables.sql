-- uses: shaped_events
SELECT * EXCLUDE (db, named), named.db AS db, named.table_name AS table_name
FROM (SELECT *, unnest(${tables_of_blanked_text}) AS named FROM shaped_events)
