-- uses: shaped_events
SELECT collection_id, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(minutes_back) AS window_start,
    count(*) AS query_count,
    sum(query_time_us)::BIGINT AS total_time_us, max(query_time_us) AS max_time_us,
    coalesce(sum(lock_time_us), 0)::BIGINT AS total_lock_us
FROM (SELECT *, unnest([0, 5]) AS minutes_back FROM shaped_events)
GROUP BY ALL
