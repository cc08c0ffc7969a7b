-- uses: definition_lines
SELECT collection_id, db, table_name, if(parts.name = '', 'PRIMARY', parts.name) AS index_name,
    CASE WHEN parts.name = '' THEN 'primary' WHEN parts.kind = '' THEN 'plain' ELSE lower(parts.kind) END AS index_kind,
    list_transform(string_split(replace(left(parts.rest, closer - 1), '`', ''), ','), lambda entry: trim(entry, ' '))
        AS index_columns
FROM (
    SELECT *, list_filter(range(1, length(parts.rest) + 1), lambda place:
        length(replace(left(parts.rest, place), '(', '')) > length(replace(left(parts.rest, place), ')', '')))[1]
            AS closer
    FROM (
        SELECT *, regexp_extract(
            line, '^ *(?:PRIMARY KEY|(?:(UNIQUE|FULLTEXT|SPATIAL) )?KEY `([^`]+)`) \((.*)', ['kind', 'name', 'rest'])
                AS parts
        FROM definition_lines WHERE ddl LIKE 'CREATE TABLE%'
    )
)
WHERE closer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection_id, db, table_name, index_name ORDER BY line_no) = 1
