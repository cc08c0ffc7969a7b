-- uses: shaped_events, shaped_records, profiled_servers
WITH statements AS (
    SELECT collection_id, query_id, fingerprint, query_time_us, 'event' AS source, event_id AS sample_no, db, sql_text
    FROM shaped_events
    UNION ALL
    SELECT collection_id, query_id, fingerprint, query_time_us, 'log', record_no, db, sql_text FROM shaped_records
), samples AS (
    FROM statements SEMI JOIN (FROM profiled_servers WHERE supported) USING (collection_id)
    WHERE regexp_matches(fingerprint, '^(select|with|insert|replace|update|delete)')
    QUALIFY row_number() OVER (PARTITION BY collection_id, query_id ORDER BY query_time_us DESC, source, sample_no) = 1
)
SELECT collection_id, query_id,
    row_number() OVER (PARTITION BY collection_id ORDER BY db NULLS FIRST, query_id)::INT AS position,
    source, sample_no, db, query_id || '.txt' AS plan_file,
    'EXPLAIN FORMAT=JSON ' || regexp_replace(sql_text, '^[[:space:]]+|;?[[:space:]]*$', '', 'g') AS explain_text
FROM samples
