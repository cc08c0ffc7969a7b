-- uses: shaped_events, shaped_records
SELECT collection_id, query_id, db, blanked_text FROM shaped_events
UNION ALL
SELECT collection_id, query_id, db, blanked_text FROM shaped_records
