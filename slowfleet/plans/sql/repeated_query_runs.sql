-- uses: shaped_events
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, collection_id, thread_id, query_id,
    min(ts) AS started_at,
    count(*) AS query_count, sum(query_time_us)::BIGINT AS total_time_us
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY collection_id, thread_id ORDER BY ts, event_id) AS run_no
    FROM (
        SELECT *, query_id = lag(query_id) OVER thread
            AND epoch_us(ts) <= lag(epoch_us(ts) + query_time_us) OVER thread + 5000000 AS continues
        FROM shaped_events WHERE thread_id IS NOT NULL
        WINDOW thread AS (PARTITION BY collection_id, thread_id ORDER BY ts, event_id)
    )
)
GROUP BY collection_id, thread_id, query_id, run_no
HAVING count(*) >= 5
