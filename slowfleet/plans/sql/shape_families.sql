-- uses: similar_shape_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([query_id_a, query_id_b]) AS near, unnest([query_id_b, query_id_a]) AS far FROM similar_shape_pairs
), reached AS (
    SELECT query_id, query_id AS member FROM shaped_events
    UNION
    SELECT query_id, far FROM reached JOIN links ON near = member
)
SELECT query_id, family_id, count(*) OVER same_family AS family_size,
    (sum(time_us) OVER same_family)::BIGINT AS family_time_us
FROM (SELECT query_id, min(member) AS family_id FROM reached GROUP BY ALL)
JOIN (SELECT query_id, sum(query_time_us) AS time_us FROM shaped_events GROUP BY ALL) USING (query_id)
WINDOW same_family AS (PARTITION BY family_id)
