-- uses: query_digest
SELECT collection_id, query_id, fingerprint, query_count, first_seen, last_seen, query_time_sum AS total_time_us,
    query_time_min AS min_time_us, query_time_max AS max_time_us, query_time_median AS median_time_us,
    query_time_p95 AS p95_time_us, lock_time_sum AS total_lock_us, rows_sent_sum AS total_rows_sent,
    rows_examined_sum AS total_rows_examined, time_rank
FROM query_digest
