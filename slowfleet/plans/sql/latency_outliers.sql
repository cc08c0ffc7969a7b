-- uses: shaped_events
SELECT event_id, collection_id, query_id, query_time_us, median_us,
    quantile_disc(abs(query_time_us - median_us), 0.5) OVER shape AS deviation_us,
    coalesce(2 * lock_time_us > query_time_us, false) AS lock_bound
FROM (SELECT *, quantile_disc(query_time_us, 0.5) OVER (PARTITION BY collection_id, query_id) AS median_us
    FROM shaped_events)
WINDOW shape AS (PARTITION BY collection_id, query_id)
QUALIFY count(*) OVER shape >= 10 AND query_time_us > median_us + 10 * deviation_us
