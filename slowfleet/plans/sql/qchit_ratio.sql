-- uses: workload_metrics
SELECT collection_id, qchit_ratio FROM workload_metrics
