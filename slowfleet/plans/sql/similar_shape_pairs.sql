-- uses: shaped_events
WITH features AS (
    SELECT query_id, len(word_pairs) AS size, unnest(word_pairs) AS feature
    FROM (
        SELECT query_id, list_distinct(list_transform(words, lambda word, place: word || ' ' || words[place + 1]))
            AS word_pairs
        FROM (SELECT DISTINCT query_id, regexp_extract_all(fingerprint, '\w+') AS words FROM shaped_events)
    )
)
SELECT a.query_id AS query_id_a, b.query_id AS query_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM features a JOIN features b ON a.feature = b.feature AND a.query_id < b.query_id
GROUP BY a.query_id, b.query_id, a.size, b.size
HAVING similarity >= 0.75
