-- uses: shaped_events
SELECT collection_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS query_count,
    count(DISTINCT query_id) AS shape_count, sum(query_time_us)::BIGINT AS total_time_us
FROM (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY collection_id ORDER BY ts, event_id) AS burst_no
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY collection_id ORDER BY ts, event_id) + INTERVAL 60 SECOND
            AS opens_burst
        FROM shaped_events
    )
)
GROUP BY collection_id, burst_no
HAVING count(*) >= 10
