SELECT *, upper(md5(fingerprint)) AS query_id, regexp_matches(fingerprint, '^(insert|replace|update|delete)')
    AS is_write
FROM (
    SELECT *, ${fingerprint_of_blanked_text} AS fingerprint
    FROM (
        SELECT *, coalesce(${blanked_text}, '') AS blanked_text
        FROM (SELECT DISTINCT * FROM slow_events)
        WHERE parse_error IS NULL AND sql_text IS NOT NULL AND ts IS NOT NULL AND query_time_us >= 0
    )
)
