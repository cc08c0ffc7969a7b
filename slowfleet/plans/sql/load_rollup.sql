-- uses: shaped_events
SELECT collection_id, depth::INT AS depth, if(depth >= 1, db, NULL) AS db, if(depth >= 2, user_name, NULL) AS user_name,
    if(depth >= 3, client_host, NULL) AS client_host, count(*) AS query_count, count(DISTINCT query_id) AS shape_count,
    sum(query_time_us)::BIGINT AS total_time_us, coalesce(sum(rows_examined), 0)::BIGINT AS total_rows_examined
FROM (SELECT *, unnest(range(4)) AS depth FROM shaped_events)
GROUP BY 1, 2, 3, 4, 5
