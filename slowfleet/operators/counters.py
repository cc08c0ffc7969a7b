"""Status and statement counters, and the ten workload metrics computed from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.text import normalize_name, parse_unsigned_number

# The workload metrics, in report order.
ENGINE_METRICS = (
    "bufferpool_hit_ratio",
    "key_cache_hit_ratio",
    "idb_log_waits_per_sec",
    "sort_merge_passes_per_sec",
    "tmp_tables_on_disk_perc",
)
STATEMENT_METRICS = (
    "select_rate",
    "insert_rate",
    "delete_rate",
    "update_rate",
    "qchit_ratio",
)
METRICS = (*ENGINE_METRICS, *STATEMENT_METRICS)

# Server counters used by the metrics. Each statement type has two counter names, one per counter source.
STATUS_COUNTERS = (
    "uptime",
    "qcache_hits",
    "innodb_buffer_pool_reads",
    "innodb_buffer_pool_read_requests",
    "key_reads",
    "key_read_requests",
    "innodb_log_waits",
    "sort_merge_passes",
    "created_tmp_disk_tables",
    "created_tmp_tables",
)
STATEMENT_TYPES = (
    "select",
    "insert",
    "insert_select",
    "delete",
    "delete_multi",
    "update",
    "update_multi",
)
STATEMENT_PREFIXES = {
    "performance_schema": "statement/sql/",
    "information_schema": "com_",
}


def clean_counters(status: DataFrame, statements: DataFrame) -> DataFrame:
    """Return (collection_id, name, value) with each counter's maximum valid value, since counters only increase."""
    return (
        _union_counter_readings(status, statements)
        .groupBy("collection_id", "name")
        .agg(F.max("value").alias("value"))
    )


def with_workload_metrics(
    servers: DataFrame,
    status: DataFrame,
    statements: DataFrame,
    missing_qcache_as_zero: bool = False,
) -> DataFrame:
    """Return the supported rows of `profile_servers` with the ten metrics added.

    Rates are averages since server start, rounded to two decimals. Metrics with missing counters
    default to 0, except the two hit ratios, which are 100 when there were no requests. Under
    performance_schema the select rate also requires the query cache counter, which MySQL 8.0 lacks;
    set `missing_qcache_as_zero` to get the actual rate for those servers.
    """
    counter_names = [
        *STATUS_COUNTERS,
        *(
            prefix + kind
            for prefix in STATEMENT_PREFIXES.values()
            for kind in STATEMENT_TYPES
        ),
    ]
    counters = (
        _union_counter_readings(status, statements)
        .groupBy("collection_id")
        .agg(
            *[
                F.expr(f"max(if(name = '{name}', value, NULL)) AS `{name}`")
                for name in counter_names
            ]
        )
    )
    if missing_qcache_as_zero:
        counters = counters.fillna({"qcache_hits": 0})
    select_count_sql = (
        f"if(counter_source = 'performance_schema', {_statement_count_sql('select')} + qcache_hits,"
        f" {_total(_statement_count_sql('select'), 'qcache_hits')})"
    )
    metric_exprs = {
        "bufferpool_hit_ratio": _hit_ratio_sql(
            "innodb_buffer_pool_reads", "innodb_buffer_pool_read_requests"
        ),
        "key_cache_hit_ratio": _hit_ratio_sql("key_reads", "key_read_requests"),
        "idb_log_waits_per_sec": _rate_per_second_sql("innodb_log_waits"),
        "sort_merge_passes_per_sec": _rate_per_second_sql("sort_merge_passes"),
        "tmp_tables_on_disk_perc": _round_to_hundredths_sql(
            _safe_divide_sql("created_tmp_disk_tables", "created_tmp_tables")
        ),
        "select_rate": _rate_per_second_sql(select_count_sql),
        "insert_rate": _rate_per_second_sql(
            _total(
                _statement_count_sql("insert"), _statement_count_sql("insert_select")
            )
        ),
        "delete_rate": _rate_per_second_sql(
            _total(_statement_count_sql("delete"), _statement_count_sql("delete_multi"))
        ),
        "update_rate": _rate_per_second_sql(
            _total(_statement_count_sql("update"), _statement_count_sql("update_multi"))
        ),
        "qchit_ratio": _round_to_hundredths_sql(
            _safe_divide_sql("qcache_hits", select_count_sql)
        ),
    }
    return (
        servers.filter("supported")
        .join(counters, "collection_id", "left")
        .selectExpr(
            *servers.columns,
            *[f"{metric_exprs[metric]} AS {metric}" for metric in METRICS],
        )
    )


def _union_counter_readings(status: DataFrame, statements: DataFrame) -> DataFrame:
    status_readings = status.select(
        "collection_id",
        normalize_name(F.col("variable_name")).alias("name"),
        parse_unsigned_number(F.trim("variable_value")).alias("value"),
    )
    statement_readings = statements.select(
        "collection_id",
        normalize_name(F.col("event_name")).alias("name"),
        F.col("count_star").cast("double").alias("value"),
    )
    return status_readings.unionByName(statement_readings).filter("value IS NOT NULL")


def _statement_count_sql(statement_type: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{source}' THEN `{prefix}{statement_type}`"
        for source, prefix in STATEMENT_PREFIXES.items()
    )
    return f"CASE counter_source {when_clauses} END"


def _total(*terms: str) -> str:
    return " + ".join(f"coalesce({term}, 0D)" for term in terms)


def _safe_divide_sql(dividend: str, divisor: str) -> str:
    return f"coalesce(try_divide({dividend}, {divisor}), 0D)"


def _round_to_hundredths_sql(value: str) -> str:
    """Return SQL that scales by 100 and rounds half to even. Adding zero normalizes negative zero."""
    return f"(rint(({value}) * 100) + 0D)"


def _rate_per_second_sql(count: str) -> str:
    return f"{_round_to_hundredths_sql(_safe_divide_sql(count, 'uptime'))} / 100"


def _hit_ratio_sql(misses: str, requests: str) -> str:
    return f"{_round_to_hundredths_sql(f'(1 - {_safe_divide_sql(misses, requests)}) * 100')} / 100"
