-- uses: event_tables
SELECT collection_id, db, table_name, count(DISTINCT query_id) AS shape_count, count(*) AS query_count,
    count(*) FILTER (is_write) AS write_count, sum(query_time_us)::BIGINT AS total_time_us,
    coalesce(sum(lock_time_us), 0)::BIGINT AS total_lock_us,
    rank() OVER (PARTITION BY collection_id ORDER BY sum(query_time_us) DESC)::INT AS load_rank
FROM event_tables
GROUP BY collection_id, db, table_name
