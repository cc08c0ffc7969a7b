-- uses: shaped_events
WITH spans AS (
    SELECT collection_id, event_id, ts, epoch_us(ts) AS start_us, start_us + query_time_us AS end_us,
        max(end_us) OVER (
            PARTITION BY collection_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM shaped_events WHERE query_time_us > 0
)
SELECT collection_id, max(overlapping) AS peak_running, first(ts ORDER BY overlapping DESC, ts) AS peak_at,
    sum(greatest(end_us - greatest(start_us, covered_until), 0))::BIGINT AS busy_us
FROM (
    SELECT *, (
        SELECT count(*) FROM spans other
        WHERE other.collection_id = own.collection_id AND other.start_us <= own.start_us AND own.start_us < other.end_us
    ) AS overlapping
    FROM spans own
)
GROUP BY ALL
