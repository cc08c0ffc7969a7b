-- uses: query_regressions, profiled_servers
SELECT earlier.major_version AS from_version, later.major_version AS to_version,
    count(DISTINCT compared.collection_id) AS upgrade_count, count(*) AS comparison_count,
        geomean(ratio) AS typical_ratio,
    count(*) FILTER (ratio > 2) AS slower_count, count(*) FILTER (ratio < 0.5) AS faster_count
FROM (
    SELECT *, median_us / previous_median_us AS ratio FROM query_regressions
    WHERE median_us > 0 AND previous_median_us > 0
) compared
JOIN profiled_servers later ON later.collection_id = compared.collection_id
JOIN profiled_servers earlier ON earlier.collection_id = previous_id
WHERE earlier.major_version <> later.major_version
GROUP BY ALL
