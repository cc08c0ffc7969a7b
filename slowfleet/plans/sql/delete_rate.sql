-- uses: workload_metrics
SELECT collection_id, delete_rate FROM workload_metrics
