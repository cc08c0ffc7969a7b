-- uses: workload_metrics
SELECT collection_id, select_rate, insert_rate, delete_rate, update_rate, qchit_ratio FROM workload_metrics
