SELECT DISTINCT * FROM plan_files
WHERE plan_text IS NOT NULL AND file_name LIKE '%.txt' AND regexp_matches(file_name, '[A-Z0-9,]')
