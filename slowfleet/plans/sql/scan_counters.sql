SELECT collection_id, lower(trim(raw_name, ' ')) AS name, max(number) AS value
FROM (
    SELECT collection_id, variable_name AS raw_name, TRY_CAST(variable_value AS DOUBLE) AS number
    FROM status_counters WHERE regexp_full_match(variable_value, ' *[0-9]+(\.[0-9]+)? *')
    UNION ALL
    SELECT collection_id, event_name, count_star FROM statement_counters WHERE count_star IS NOT NULL
)
GROUP BY ALL
