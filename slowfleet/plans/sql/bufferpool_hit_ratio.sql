-- uses: workload_metrics
SELECT collection_id, bufferpool_hit_ratio FROM workload_metrics
