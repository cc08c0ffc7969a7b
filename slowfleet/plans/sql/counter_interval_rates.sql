-- uses: scan_counters, consecutive_runs
SELECT runs.collection_id, later.name, previous_id, uptime.value < elapsed AS restarted,
    CASE WHEN restarted THEN later.value / nullif(uptime.value, 0)
         WHEN later.value >= earlier.value THEN (later.value - earlier.value) / nullif(elapsed, 0) END AS per_second
FROM consecutive_runs runs
JOIN scan_counters uptime ON uptime.collection_id = runs.collection_id AND uptime.name = 'uptime'
JOIN scan_counters later ON later.collection_id = runs.collection_id AND later.name <> 'uptime'
JOIN scan_counters earlier ON earlier.collection_id = previous_id AND earlier.name = later.name
