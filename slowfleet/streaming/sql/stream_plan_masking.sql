-- uses: sanitize_plan_files
FROM sanitize_plan_files
