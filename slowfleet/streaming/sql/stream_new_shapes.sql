-- uses: shaped_events
SELECT server_name, query_id, fingerprint, event_id AS first_event_id, collection_id, ts AS first_seen,
    query_time_us AS first_time_us
FROM shaped_events JOIN collection_runs USING (collection_id)
QUALIFY row_number() OVER (PARTITION BY server_name, query_id ORDER BY ts, event_id) = 1
