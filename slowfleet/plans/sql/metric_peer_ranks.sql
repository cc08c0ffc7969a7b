-- uses: workload_metrics
SELECT collection_id, metric, major_version, value, count(*) OVER peers AS peer_count,
    quantile_disc(value, 0.5) OVER peers AS peer_median,
    (rank() OVER (peers ORDER BY value) - 1) / count(*) OVER peers AS share_below
FROM (UNPIVOT workload_metrics ON COLUMNS(* EXCLUDE collection_id) INTO NAME metric VALUE value)
JOIN profiled_servers USING (collection_id)
WINDOW peers AS (PARTITION BY major_version, metric)
