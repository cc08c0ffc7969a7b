-- uses: query_fingerprint
SELECT DISTINCT event_id, collection_id, if(query_id IS NULL, 'quarantined', 'accepted') AS route, ts, query_time_us,
    query_id,
    fingerprint, coalesce(shipped_at > ts + INTERVAL 1 HOUR, false) AS late
FROM slow_events LEFT JOIN query_fingerprint USING (event_id, collection_id)
