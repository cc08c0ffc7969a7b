-- uses: workload_metrics
SELECT collection_id, update_rate FROM workload_metrics
