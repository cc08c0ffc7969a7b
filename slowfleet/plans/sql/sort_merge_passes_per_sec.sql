-- uses: workload_metrics
SELECT collection_id, sort_merge_passes_per_sec FROM workload_metrics
