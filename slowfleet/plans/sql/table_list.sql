-- uses: script_table_list
SELECT collection_id, line_no, table_entry FROM script_table_list WHERE table_entry IS NOT NULL
