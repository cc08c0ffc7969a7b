-- uses: scan_plan_files
SELECT DISTINCT * FROM (
    SELECT collection_id, unnest(regexp_extract_all(
        if(regexp_matches(line, '^[[:space:]]*"') AND rest LIKE '"%"',
            regexp_replace(rest[2:-2], '\\(["\\])', '\1', 'g'), rest),
        '"([^"]*)"', 1)) AS literal
    FROM (
        SELECT *, regexp_replace(regexp_extract(line, ':[[:space:]]*(.*?)[[:space:]]*$', 1), ',$', '') AS rest
        FROM scan_plan_files
        WHERE regexp_matches(
            line, 'attached|Message:|expanded_query|original_condition|resulting_condition|constant_condition_in_bnl')
    )
)
WHERE literal <> ''
