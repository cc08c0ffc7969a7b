-- uses: shaped_records
SELECT collection_id, db, query_id, count(*) AS query_count, sum(query_time_us)::BIGINT AS total_time_us,
    max(ts) AS last_seen
FROM shaped_records
GROUP BY ALL
