-- uses: workload_metrics
SELECT collection_id, insert_rate FROM workload_metrics
