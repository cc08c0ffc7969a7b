-- uses: index_inventory, plan_table_access, query_digest
SELECT inventory.collection_id, db, table_name, index_name, index_kind, count(file_name) AS plan_count,
    coalesce(sum(query_count), 0)::BIGINT AS query_count, coalesce(sum(query_time_sum), 0)::BIGINT AS total_time_us
FROM index_inventory inventory
LEFT JOIN (
    SELECT DISTINCT collection_id, table_name, index_name, file_name FROM plan_table_access
) USING (collection_id, table_name, index_name)
LEFT JOIN query_digest digest ON digest.collection_id = inventory.collection_id AND file_name = query_id || '.txt'
GROUP BY ALL
