-- uses: workload_metrics
SELECT collection_id, select_rate FROM workload_metrics
