-- uses: mask_literals, definition_lines
SELECT collection_id, source, db, object_name, kind, count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT *, unnest([
        if(regexp_matches(line, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]'), 'email', NULL),
        if(regexp_matches(line, '[0-9]{9}'), 'long_number', NULL),
        if(regexp_matches(line, '0x[0-9A-Fa-f]{8}'), 'hex_value', NULL)
    ]) AS kind
    FROM (
        SELECT collection_id, 'plan' AS source, '' AS db, file_name AS object_name, line_no, line FROM mask_literals
        UNION ALL
        SELECT collection_id, 'definition', db, table_name, line_no, line FROM definition_lines
    )
)
WHERE kind IS NOT NULL
GROUP BY ALL
