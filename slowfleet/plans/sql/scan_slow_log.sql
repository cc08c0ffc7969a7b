WITH log_lines AS (
    SELECT collection_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT collection_id, string_split(string_agg(log_text, '' ORDER BY chunk_no), chr(10)) AS lines
        FROM (SELECT DISTINCT collection_id, chunk_no, log_text FROM slow_log_chunks)
        GROUP BY ALL
    )
), record_lines AS (
    SELECT *, count(*) FILTER (line LIKE '# User@Host: %') OVER (PARTITION BY collection_id ORDER BY line_no)
        AS record_no
    FROM log_lines
    WHERE NOT (line LIKE '# Time:%' OR line LIKE '%started with:' OR line LIKE 'Tcp port: %'
        OR line LIKE 'Time %Argument')
    QUALIFY record_no > 0
), sectioned AS (
    SELECT *, min(line_no) FILTER (regexp_full_match(line, 'SET timestamp=[0-9]+;'))
        OVER (PARTITION BY collection_id, record_no) AS header_end,
        coalesce(line_no < header_end, true) AS in_header
    FROM record_lines
), records AS (
    SELECT collection_id, record_no,
        TRY_CAST(max(regexp_extract(line, '[0-9]+')) FILTER (line_no = header_end) AS BIGINT) AS seconds,
        arg_max(replace(line[5:-2], '`', ''), line_no) FILTER (in_header AND line LIKE 'use _%;') AS used_db,
        regexp_extract(
            arg_min(line, line_no) FILTER (in_header AND starts_with(line, '# Query_time:')),
            '^# Query_time: *(\d+(?:\.\d+)?) +Lock_time: *(\d+(?:\.\d+)?) +Rows_sent: *(\d+) +Rows_examined: *(\d+)(?:\s|$)',
            ['query', 'lock', 'sent', 'examined']) AS fields,
        if(max(header_end) IS NULL, NULL, regexp_replace(
            coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (line_no > header_end), ''),
            '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS sql_text
    FROM sectioned
    GROUP BY collection_id, record_no
), measured AS (
    SELECT *, [
        TRY_CAST(TRY_CAST(fields.query AS DECIMAL(28, 6)) * 1000000 AS BIGINT),
        TRY_CAST(TRY_CAST(fields.lock AS DECIMAL(28, 6)) * 1000000 AS BIGINT),
        TRY_CAST(fields.sent AS BIGINT), TRY_CAST(fields.examined AS BIGINT)
    ] AS attempted, if(list_count(attempted) = 4, attempted, NULL) AS numbers
    FROM records
)
SELECT collection_id, record_no, make_timestamp(if(seconds < 253402300800, seconds, NULL) * 1000000) AS ts,
    last_value(used_db IGNORE NULLS) OVER (PARTITION BY collection_id ORDER BY record_no) AS db,
    numbers[1] AS query_time_us, numbers[2] AS lock_time_us, numbers[3] AS rows_sent, numbers[4] AS rows_examined,
        sql_text,
    numbers IS NOT NULL AND coalesce(sql_text LIKE '%;', false) AS valid,
    CASE WHEN numbers IS NULL THEN 'unreadable measures' WHEN sql_text IS NULL THEN 'no timestamp line'
         WHEN NOT valid THEN 'statement cut short' END AS parse_error
FROM measured
