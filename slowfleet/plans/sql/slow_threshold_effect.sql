-- uses: shaped_events, slow_log_audit
SELECT collection_id, threshold_ms, count(*) FILTER (kept) AS kept_events,
    count(DISTINCT query_id) FILTER (kept) AS kept_shapes,
    sum(if(kept, query_time_us, 0)) / nullif(sum(query_time_us), 0) AS kept_time_share,
    threshold_ms / 1000 < long_query_time AS below_configured
FROM (
    SELECT *, query_time_us > threshold_ms * 1000 AS kept
    FROM (SELECT *, unnest([100, 500, 1000, 2000, 5000, 10000]) AS threshold_ms FROM shaped_events)
)
JOIN slow_log_audit USING (collection_id)
GROUP BY ALL
