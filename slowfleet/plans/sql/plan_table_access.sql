-- uses: scan_plan_files
SELECT collection_id, file_name, access_no,
    trim(max(member.text) FILTER (member.name = 'table_name'), '"') AS table_name,
    trim(arg_min(member.text, line_no) FILTER (member.name = 'access_type' AND member.text <> ''), '"') AS access_type,
    trim(arg_min(member.text, line_no) FILTER (member.name = 'key' AND member.text <> ''), '"') AS index_name,
    (arg_min(member.number, line_no) FILTER (member.name IN ('rows', 'rows_examined_per_scan')
        AND member.number <> ''))::BIGINT
        AS estimated_rows
FROM (
    SELECT *, count(*) FILTER (member.name = 'table_name' AND member.text <> '')
        OVER (PARTITION BY collection_id, file_name ORDER BY line_no)::INT AS access_no
    FROM (
        SELECT *, regexp_extract(
            line, '^[[:space:]]*"([^"]*)": *(?:("[^"]*")|([0-9]{1,18})),?[[:space:]]*$', ['name', 'text', 'number'])
                AS member
        FROM scan_plan_files
    )
)
WHERE access_no > 0
GROUP BY collection_id, file_name, access_no
