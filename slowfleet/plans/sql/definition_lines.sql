SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
FROM (SELECT DISTINCT *, string_split(ddl, chr(10)) AS lines FROM table_definitions)
