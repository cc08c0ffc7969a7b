-- uses: workload_metrics
SELECT collection_id, key_cache_hit_ratio FROM workload_metrics
