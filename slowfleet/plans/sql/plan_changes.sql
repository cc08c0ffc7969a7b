-- uses: plan_table_access
SELECT collection_id, file_name, server_name, lag(collection_id) OVER earlier AS previous_id,
    lag(signature) OVER earlier AS previous_signature, signature
FROM (
    SELECT collection_id, file_name,
        string_agg(concat(table_name, ':', access_type, ':', index_name), ',' ORDER BY access_no) AS signature
    FROM plan_table_access GROUP BY ALL
)
JOIN collection_runs USING (collection_id)
WINDOW earlier AS (PARTITION BY server_name, file_name ORDER BY collected_at, collection_id)
QUALIFY signature <> previous_signature
