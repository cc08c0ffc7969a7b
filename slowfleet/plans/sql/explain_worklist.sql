-- uses: query_digest, profiled_servers
SELECT digest.collection_id, digest.query_id, sample_event_id, db, major_version, 'EXPLAIN ' || sql_text AS explain_text
FROM query_digest digest
JOIN profiled_servers USING (collection_id)
JOIN shaped_events ON event_id = sample_event_id
WHERE supported AND regexp_matches(digest.fingerprint, '^(select|with|insert|replace|update|delete)')
