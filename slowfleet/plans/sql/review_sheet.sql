-- uses: query_digest, query_tables
SELECT collection_id, time_rank, query_id, fingerprint, query_count, query_time_sum AS total_time_us,
    query_time_sum / nullif(sum(query_time_sum) OVER whole, 0) AS time_share,
    sum(query_time_sum) OVER (whole ORDER BY time_rank) / nullif(sum(query_time_sum) OVER whole, 0) AS cumulative_share,
    rows_examined_sum / nullif(rows_sent_sum, 0) AS examined_per_sent,
    coalesce(touched, []) AS table_names,
    EXISTS (
        FROM plan_files plans
        WHERE plans.collection_id = digest.collection_id AND file_name = digest.query_id || '.txt' AND plan_text <> ''
    ) AS has_plan
FROM query_digest digest
LEFT JOIN (
    SELECT collection_id, query_id, list_sort(list(DISTINCT table_name)) AS touched FROM query_tables GROUP BY ALL
) USING (collection_id, query_id)
WINDOW whole AS (PARTITION BY collection_id)
QUALIFY time_rank <= 10
