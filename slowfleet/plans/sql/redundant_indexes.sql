-- uses: index_inventory
SELECT collection_id, db, table_name, own.index_name, own.index_columns,
    first(other.index_name ORDER BY len(other.index_columns) DESC, other.index_name) AS covered_by
FROM index_inventory own JOIN index_inventory other USING (collection_id, db, table_name)
WHERE own.index_kind = 'plain' AND other.index_kind IN ('primary', 'unique', 'plain')
    AND own.index_columns = other.index_columns[:len(own.index_columns)]
    AND (other.index_kind <> 'plain' OR own.index_columns <> other.index_columns OR other.index_name < own.index_name)
GROUP BY ALL
