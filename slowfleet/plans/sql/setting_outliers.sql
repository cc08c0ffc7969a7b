-- uses: profiled_servers
WITH held AS (
    SELECT server_name, name, is_mariadb, value,
        count(*) OVER (PARTITION BY is_mariadb, name, value) AS holders,
        count(*) OVER (PARTITION BY is_mariadb, name) AS peer_count
    FROM (
        FROM profiled_servers
        QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY collected_at DESC, collection_id DESC) = 1
    )
    JOIN scan_variables USING (collection_id)
    WHERE supported
)
SELECT server_name, name, is_mariadb, value, usual_value, usual_count, peer_count
FROM held
JOIN (
    SELECT DISTINCT is_mariadb, name, value AS usual_value, holders AS usual_count FROM held
    WHERE holders > peer_count / 2
) USING (is_mariadb, name)
WHERE value <> usual_value
