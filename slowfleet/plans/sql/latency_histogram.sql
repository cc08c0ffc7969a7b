-- uses: shaped_events
SELECT collection_id, query_id, least(length(query_time_us::TEXT) - 1, 7)::INT AS bucket, count(*) AS query_count,
    sum(query_time_us)::BIGINT AS total_time_us,
    count(*) / sum(count(*)) OVER (PARTITION BY collection_id, query_id) AS count_share
FROM shaped_events
GROUP BY 1, 2, 3
