-- uses: query_digest, consecutive_runs
SELECT collection_id, query_id, previous_id, coalesce(later.query_count, 0) AS query_count,
    coalesce(earlier.query_count, 0) AS previous_count, later.query_time_median AS median_us,
    earlier.query_time_median AS previous_median_us,
    CASE WHEN previous_median_us IS NULL THEN 'new' WHEN median_us IS NULL THEN 'gone'
         WHEN median_us > 2 * previous_median_us THEN 'slower' WHEN previous_median_us > 2 * median_us THEN 'faster'
         ELSE 'steady' END AS verdict
FROM (FROM consecutive_runs JOIN query_digest USING (collection_id)) later
FULL JOIN (
    SELECT runs.collection_id, previous_id, query_id, query_count, query_time_median
    FROM consecutive_runs runs JOIN query_digest digest ON digest.collection_id = previous_id
) earlier USING (collection_id, previous_id, query_id)
