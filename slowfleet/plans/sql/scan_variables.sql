SELECT collection_id, lower(trim(variable_name, ' ')) AS name, variable_value AS value
FROM server_variables
WHERE variable_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection_id, name ORDER BY fetched_at DESC, variable_value DESC) = 1
