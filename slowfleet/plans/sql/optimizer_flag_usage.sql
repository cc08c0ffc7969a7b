-- uses: profiled_servers
SELECT major_version, is_mariadb, flag,
    count(*) FILTER (state = 'on') AS on_count, count(*) FILTER (state = 'off') AS off_count
FROM (
    SELECT *, trim(split_part(item, '=', 1), ' ') AS flag, regexp_extract(item, '^[^=]*= *(on|off) *$', 1) AS state
    FROM (
        SELECT collection_id, major_version, is_mariadb, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT *, string_split(lower(settings['optimizer_switch']), ',') AS items FROM profiled_servers
            WHERE supported)
    )
    WHERE flag <> '' AND state <> ''
    QUALIFY row_number() OVER (PARTITION BY collection_id, flag ORDER BY place DESC) = 1
)
GROUP BY ALL
