-- uses: event_tables
SELECT event_id, collection_id, query_id, lock_time_us, coalesce(suspects, 0) AS suspect_count, first_suspect_id
FROM shaped_events
LEFT JOIN (
    SELECT waiter.event_id, count(DISTINCT writer.event_id) AS suspects,
        first(writer.event_id ORDER BY writer.ts, writer.event_id) AS first_suspect_id
    FROM event_tables waiter
    JOIN event_tables writer
        ON writer.collection_id = waiter.collection_id AND writer.db IS NOT DISTINCT FROM waiter.db
        AND writer.table_name = waiter.table_name AND writer.event_id <> waiter.event_id
        AND waiter.ts >= writer.ts AND epoch_us(waiter.ts) < epoch_us(writer.ts) + writer.query_time_us
    WHERE writer.is_write AND waiter.lock_time_us >= 100000
    GROUP BY ALL
) USING (event_id)
WHERE lock_time_us >= 100000
