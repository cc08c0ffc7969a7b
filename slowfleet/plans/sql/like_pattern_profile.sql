-- uses: shaped_events
SELECT collection_id, query_id, code, code[1] IN ('%', '_') AS leading_wildcard, count(*) AS query_count,
    sum(query_time_us)::BIGINT AS total_time_us
FROM (
    SELECT DISTINCT event_id, collection_id, query_id, query_time_us, ${code_of_literal} AS code
    FROM (
        SELECT *, unnest(regexp_extract_all(sql_text,
            '(?is)`[^`]*`|/\*.*?\*/|(?:-- |#)[^\n]*|''(?:[^''\\]|\\.|'''')*''|"(?:[^"\\]|\\.|"")*"'
            || '|\blike[[:space:]]*(''(?:[^''\\]|\\.|'''')*''|"(?:[^"\\]|\\.|"")*")', 1))[2:-2] AS literal
        FROM shaped_events
    )
    WHERE literal <> ''
)
GROUP BY ALL
