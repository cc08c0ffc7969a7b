-- uses: query_digest
SELECT collection_id, query_id, fingerprint, query_count, query_time_sum AS total_time_us,
    query_time_max AS max_time_us,
    first_seen, last_seen, sample_event_id
FROM query_digest
