-- uses: shaped_events
SELECT server_name, ts::DATE AS event_day, query_id, count(*) AS query_count,
    sum(query_time_us)::BIGINT AS total_time_us,
    max(query_time_us) AS max_time_us, min(ts) AS first_seen, max(ts) AS last_seen
FROM shaped_events JOIN collection_runs USING (collection_id)
GROUP BY ALL
