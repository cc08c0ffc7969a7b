-- uses: workload_metrics
SELECT collection_id, idb_log_waits_per_sec FROM workload_metrics
