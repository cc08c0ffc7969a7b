-- uses: scan_variables
SELECT server_name, name, first_collection_id, value, valid_from,
    lead(valid_from) OVER (PARTITION BY server_name, name ORDER BY first_place) AS valid_to, collection_count
FROM (
    SELECT server_name, name, value, min(place) AS first_place, arg_min(collection_id, place) AS first_collection_id,
        min(collected_at) AS valid_from, count(*) AS collection_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY server_name, name ORDER BY collected_at, collection_id) AS place,
            row_number() OVER (PARTITION BY server_name, name, value ORDER BY collected_at, collection_id)
                AS place_of_value
        FROM scan_variables JOIN collection_runs USING (collection_id)
    )
    GROUP BY server_name, name, value, place - place_of_value
)
