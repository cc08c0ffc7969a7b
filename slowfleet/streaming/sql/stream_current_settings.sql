SELECT server_name, lower(trim(variable_name, ' ')) AS name, variable_value AS value, collection_id, fetched_at
FROM server_variables JOIN collection_runs USING (collection_id)
WHERE variable_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY server_name, name ORDER BY fetched_at DESC, collection_id DESC, value DESC) = 1
