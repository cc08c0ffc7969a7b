-- uses: shaped_records
SELECT collection_id, query_id, fingerprint, count(*) AS query_count, min(ts) AS first_seen, max(ts) AS last_seen,
    sum(query_time_us)::BIGINT AS total_time_us, min(query_time_us) AS min_time_us, max(query_time_us) AS max_time_us,
    quantile_disc(query_time_us, 0.5) AS median_time_us, quantile_disc(query_time_us, 0.95) AS p95_time_us,
    sum(lock_time_us)::BIGINT AS total_lock_us, sum(rows_sent)::BIGINT AS total_rows_sent,
    sum(rows_examined)::BIGINT AS total_rows_examined,
    row_number() OVER (PARTITION BY collection_id ORDER BY sum(query_time_us) DESC, query_id)::INT AS time_rank
FROM shaped_records
GROUP BY collection_id, query_id, fingerprint
