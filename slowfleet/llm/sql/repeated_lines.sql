-- For documents with unique ids.
WITH split AS (SELECT doc_id, text, CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
windows AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS three_lines
    FROM numbered WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)),
repeats AS (
    SELECT *, coalesce(regexp_matches(three_lines, '[^ \t-\r]'), false)
              AND row_number() OVER (PARTITION BY three_lines ORDER BY doc_id, line_no) > 1 AS is_later
    FROM windows),
covered AS (SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS removed FROM repeats),
spans AS (SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS opens FROM covered)
SELECT doc_id, count(line_no) AS n_lines, count(*) FILTER (removed) AS n_removed_lines, count(*) FILTER (opens) AS n_spans,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), any_value(left(text, 0))) AS text
FROM split LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
