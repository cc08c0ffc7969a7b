-- uses: sanitize_plan_files
SELECT collection_id, file_name, generate_subscripts(lines, 1)::INT AS line_no, rtrim(unnest(lines), chr(10)) AS line
FROM (SELECT *, regexp_extract_all(masked_text, '[^\n]*\n|[^\n]+') AS lines FROM sanitize_plan_files)
