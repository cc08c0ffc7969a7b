-- uses: dedupe_statements
SELECT *, CASE WHEN contains(command_text, 'SHOW CREATE TABLE')
    THEN regexp_replace(regexp_replace(command_text, 'SHOW CREATE TABLE ', ''), '\\G', '') END AS table_entry
FROM dedupe_statements
