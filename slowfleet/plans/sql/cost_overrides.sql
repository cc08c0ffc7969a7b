-- uses: cost_model
SELECT DISTINCT collection_id, source_table,
    list_filter(cost_fields, lambda f: f.field_name = 'cost_name')[1].field_value AS cost_name,
    TRY_CAST(regexp_extract(list_filter(cost_fields, lambda f: f.field_name = 'cost_value')[1].field_value,
        '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS cost_value,
    TRY_CAST(regexp_extract(list_filter(cost_fields, lambda f: f.field_name = 'default_value')[1].field_value,
        '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS default_value,
    cost_value / nullif(default_value, 0) AS ratio
FROM cost_model
WHERE cost_family = 'mysql' AND cost_name IS NOT NULL AND cost_value IS NOT NULL
