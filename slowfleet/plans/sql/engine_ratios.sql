-- uses: workload_metrics
SELECT * EXCLUDE (select_rate, insert_rate, delete_rate, update_rate, qchit_ratio) FROM workload_metrics
