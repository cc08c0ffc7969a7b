-- uses: shaped_events
SELECT query_id, fingerprint, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM shaped_events
GROUP BY query_id, fingerprint
QUALIFY 200 * estimated_count >= total_count
