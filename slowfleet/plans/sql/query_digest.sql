-- uses: shaped_events
SELECT collection_id, query_id, fingerprint, count(*) AS query_count, min(ts) AS first_seen, max(ts) AS last_seen,
    first(event_id ORDER BY query_time_us DESC, event_id) AS sample_event_id,
    row_number() OVER (PARTITION BY collection_id ORDER BY sum(query_time_us) DESC, query_id)::INT AS time_rank,
    sum(query_time_us)::BIGINT AS query_time_sum, min(query_time_us) AS query_time_min,
        max(query_time_us) AS query_time_max,
    avg(query_time_us) AS query_time_mean, quantile_disc(query_time_us, 0.5) AS query_time_median,
    quantile_disc(query_time_us, 0.95) AS query_time_p95,
    sum(lock_time_us)::BIGINT AS lock_time_sum, min(lock_time_us) AS lock_time_min, max(lock_time_us) AS lock_time_max,
    avg(lock_time_us) AS lock_time_mean, quantile_disc(lock_time_us, 0.5) AS lock_time_median,
    quantile_disc(lock_time_us, 0.95) AS lock_time_p95,
    sum(rows_sent)::BIGINT AS rows_sent_sum, min(rows_sent) AS rows_sent_min, max(rows_sent) AS rows_sent_max,
    avg(rows_sent) AS rows_sent_mean, quantile_disc(rows_sent, 0.5) AS rows_sent_median,
    quantile_disc(rows_sent, 0.95) AS rows_sent_p95,
    sum(rows_examined)::BIGINT AS rows_examined_sum, min(rows_examined) AS rows_examined_min,
        max(rows_examined) AS rows_examined_max,
    avg(rows_examined) AS rows_examined_mean, quantile_disc(rows_examined, 0.5) AS rows_examined_median,
    quantile_disc(rows_examined, 0.95) AS rows_examined_p95
FROM shaped_events
GROUP BY collection_id, query_id, fingerprint
