-- uses: scan_plan_files
SELECT DISTINCT * FROM (
    SELECT collection_id, unnest(regexp_extract_all(line, '''((?:[^''\\]|\\.|'''')*)''(?:[^'']|$)', 1)) AS literal
    FROM scan_plan_files
)
WHERE literal <> ''
