SELECT collection_id, row_number() OVER (PARTITION BY collection_id ORDER BY command_text)::INT AS line_no, command_text
FROM (SELECT DISTINCT * FROM script_lines WHERE command_text IS NOT NULL)
