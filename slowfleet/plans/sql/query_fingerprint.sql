-- uses: shaped_events
SELECT event_id, collection_id, fingerprint, query_id FROM shaped_events
