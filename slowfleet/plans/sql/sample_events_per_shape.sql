-- uses: shaped_events
SELECT event_id, collection_id, query_id, row_number() OVER (shape ORDER BY md5(event_id::TEXT), event_id)::INT
    AS sample_no,
    db, sql_text, count(*) OVER shape / least(count(*) OVER shape, 5) AS weight
FROM shaped_events
WINDOW shape AS (PARTITION BY collection_id, query_id)
QUALIFY sample_no <= 5
