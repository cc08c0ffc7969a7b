SELECT *, lag(collection_id) OVER earlier AS previous_id,
    (epoch_us(collected_at) - epoch_us(lag(collected_at) OVER earlier)) / 1e6 AS elapsed
FROM collection_runs
WINDOW earlier AS (PARTITION BY server_name ORDER BY collected_at, collection_id)
QUALIFY previous_id IS NOT NULL
