-- uses: workload_metrics
SELECT collection_id, tmp_tables_on_disk_perc FROM workload_metrics
