"""Declared schemas of the exported tables. A collection is one run against one server; timestamps are UTC."""

SCHEMAS = {
    "collection_runs": "collection_id bigint, server_name string, collected_at timestamp_ntz, schema_answer string",
    "server_variables": "collection_id bigint, variable_name string, variable_value string, fetched_at timestamp_ntz",
    "status_counters": "collection_id bigint, variable_name string, variable_value string",
    "statement_counters": "collection_id bigint, event_name string, count_star bigint",
    "log_files": "collection_id bigint, attempt int, log_path string, size_bytes bigint",
    "slow_events": (
        "event_id bigint, collection_id bigint, ts timestamp_ntz, shipped_at timestamp_ntz, db string, "
        "user_name string, client_host string, thread_id bigint, query_time_us bigint, lock_time_us bigint, "
        "rows_sent bigint, rows_examined bigint, sql_text string, parse_error string"
    ),
    "slow_log_chunks": "collection_id bigint, chunk_no bigint, shipped_at timestamp_ntz, log_text string",
    "script_lines": "collection_id bigint, command_text string",
    "table_definitions": "collection_id bigint, db string, table_name string, ddl string",
    "plan_files": "collection_id bigint, file_name string, plan_text string",
    "cost_rows": (
        "collection_id bigint, cost_family string, source_table string, "
        "cost_fields array<struct<field_name: string, field_value: string>>"
    ),
    "column_stats": (
        "collection_id bigint, db string, table_name string, column_name string, distinct_count bigint, "
        "row_count bigint"
    ),
}
