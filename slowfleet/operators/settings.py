"""Deduplicate server settings and derive each server's profile, slow log and statistics configuration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.text import (
    normalize_name,
    parse_unsigned_integer,
    parse_unsigned_number,
)

# The MySQL and MariaDB major versions whose settings and counters are supported.
SUPPORTED_VERSIONS = ("5.6", "5.7", "8.0", "10.4", "10.5", "10.6")

# The server settings that a review uses, grouped by purpose and in report order.
VERSION_SETTINGS = ("version", "innodb_version")
ISOLATION_SETTINGS = ("transaction_isolation", "tx_isolation")
GENERAL_SETTINGS = (
    "innodb_stats_on_metadata",
    "query_cache_type",
    "query_cache_size",
    "query_cache_limit",
    "tmp_table_size",
    "max_heap_table_size",
    "sort_buffer_size",
    "join_buffer_size",
    "max_sort_length",
)
STATISTICS_SETTINGS = (
    "innodb_stats_persistent",
    "innodb_stats_auto_recalc",
    "innodb_stats_include_delete_marked",
    "innodb_stats_method",
    "innodb_stats_on_metadata",
    "innodb_stats_persistent_sample_pages",
    "innodb_stats_sample_pages",
    "innodb_stats_transient_sample_pages",
)
MARIADB_STATISTICS_SETTINGS = ("innodb_stats_traditional", "use_stat_tables")
SLOW_LOG_SETTINGS = (
    "slow_query_log",
    "long_query_time",
    "log_slow_admin_statements",
    "log_slow_slave_statements",
    "min_examined_row_limit",
    "log_output",
    "slow_query_log_file",
)
# Settings that produce a warning rather than an error when missing.
OPTIONAL_SETTINGS = (
    "show_compatibility_56",
    "query_cache_type",
    "query_cache_size",
    "query_cache_limit",
    "innodb_stats_sample_pages",
    "slow_query_log",
    "log_slow_admin_statements",
    "log_slow_slave_statements",
)
COMMON_SETTINGS = sorted(
    {*GENERAL_SETTINGS, *STATISTICS_SETTINGS, "optimizer_switch", *SLOW_LOG_SETTINGS}
)
KNOWN_SETTINGS = sorted(
    {
        *VERSION_SETTINGS,
        *ISOLATION_SETTINGS,
        *COMMON_SETTINGS,
        *MARIADB_STATISTICS_SETTINGS,
        *OPTIONAL_SETTINGS,
    }
)

PROFILE_COLUMNS = [
    "collection_id",
    "version",
    "major_version",
    "is_mariadb",
    "supported",
    "counter_source",
]


def successful_reads(variables: DataFrame) -> DataFrame:
    """Return the reads with a non-null value, as (collection_id, name, value, fetched_at)."""
    return variables.filter("variable_value IS NOT NULL").select(
        "collection_id",
        normalize_name(F.col("variable_name")).alias("name"),
        F.col("variable_value").alias("value"),
        "fetched_at",
    )


def clean_settings(variables: DataFrame) -> DataFrame:
    """Return (collection_id, name, value) from each setting's latest successful read; ties take the greatest value."""
    reads = successful_reads(variables)
    return reads.groupBy("collection_id", "name").agg(
        F.expr("max(struct(fetched_at, value)).value AS value")
    )


def profile_servers(runs: DataFrame, variables: DataFrame) -> DataFrame:
    """Return each run with the profile columns and one column per known setting, null where it is missing.

    The major version comes from `innodb_version`, since the storage engine determines which settings
    exist. From 5.7 on, statement counters are in performance_schema, unless 5.7 runs in
    compatibility mode.
    """
    pivoted_settings = (
        successful_reads(variables)
        .selectExpr("collection_id", "name", "struct(fetched_at, value) AS latest")
        .groupBy("collection_id")
        .agg(
            *[
                F.expr(f"(max(latest) FILTER (WHERE name = '{name}')).value AS {name}")
                for name in KNOWN_SETTINGS
            ]
        )
    )
    major_version = F.substring_index("innodb_version", ".", 2)
    is_supported = F.coalesce(major_version.isin(*SUPPORTED_VERSIONS), F.lit(False))
    uses_performance_schema = (major_version == "8.0") | (
        (major_version == "5.7") & (F.col("show_compatibility_56") == "0")
    )
    return runs.join(pivoted_settings, "collection_id", "left").withColumns(
        {
            "major_version": major_version,
            "is_mariadb": F.coalesce(
                F.col("version").rlike("(?i)mariadb"), F.lit(False)
            ),
            "supported": is_supported,
            "counter_source": F.when(
                uses_performance_schema, "performance_schema"
            ).when(is_supported, "information_schema"),
        }
    )


def is_on(name: str) -> Column:
    """Return whether a boolean setting is exactly `1`; false if it is missing."""
    return F.expr(f"{name} <=> '1'")


def uses_mariadb_statistics() -> Column:
    """Return whether MariaDB-specific statistics settings apply, i.e. on MariaDB without persistent statistics."""
    return F.col("is_mariadb") & ~is_on("innodb_stats_persistent")


def should_defer_schema_collection() -> Column:
    """Return whether reading definitions would trigger a statistics refresh that has not been approved."""
    return is_on("innodb_stats_on_metadata") & ~F.col("schema_answer").eqNullSafe("Y")


def missing_settings_array() -> Column:
    """Return the expected settings missing from a `profile_servers` row, as array<struct<name, severity>>."""
    is_supported = F.col("supported")
    major_version = F.col("major_version")
    requirements = [
        (F.lit(True), VERSION_SETTINGS),
        (is_supported, COMMON_SETTINGS),
        (is_supported & uses_mariadb_statistics(), MARIADB_STATISTICS_SETTINGS),
        (is_supported & (major_version != "8.0"), ["tx_isolation"]),
        (major_version == "8.0", ["transaction_isolation"]),
        (major_version == "5.7", ["show_compatibility_56"]),
    ]
    missing_names = [
        F.when(condition, _null_column_names(names)).otherwise(F.array())
        for condition, names in requirements
    ]
    return F.transform(
        F.array_compact(F.concat(*missing_names)),
        lambda name: F.struct(
            name.alias("name"),
            F.when(name.isin(*OPTIONAL_SETTINGS), "WARN")
            .otherwise("ERROR")
            .alias("severity"),
        ),
    )


def find_missing_settings(servers: DataFrame) -> DataFrame:
    """Return (collection_id, name, severity): ERROR for a missing required setting, WARN for an optional one."""
    return servers.select("collection_id", F.inline(missing_settings_array()))


def audit_slow_log(servers: DataFrame) -> DataFrame:
    """Return each collection's slow log configuration, which determines what its digest can miss."""
    return servers.select(
        "collection_id",
        is_on("slow_query_log").alias("enabled"),
        parse_unsigned_number(F.trim("long_query_time")).alias("long_query_time"),
        (F.col("log_slow_admin_statements") != "0").alias("logs_admin"),
        (F.col("log_slow_slave_statements") != "0").alias("logs_replica"),
        parse_unsigned_integer(F.col("min_examined_row_limit")).alias(
            "min_examined_rows"
        ),
        "log_output",
        F.col("slow_query_log_file").alias("log_path"),
    )


def get_statistics_sampling(servers: DataFrame) -> DataFrame:
    """Return how each supported collection samples table statistics, as (collection_id, mode, sample_pages)."""
    is_persistent = is_on("innodb_stats_persistent")
    mode = (
        F.when(is_persistent, "persistent")
        .when(~F.col("is_mariadb"), "transient")
        .when(is_on("innodb_stats_traditional"), "dynamic")
        .otherwise("unreported")
    )
    sample_pages = F.when(
        is_persistent, F.col("innodb_stats_persistent_sample_pages")
    ).when(~F.col("is_mariadb"), F.col("innodb_stats_transient_sample_pages"))
    return servers.filter("supported").select(
        "collection_id",
        mode.alias("mode"),
        parse_unsigned_integer(sample_pages).alias("sample_pages"),
    )


def _null_column_names(names: Sequence[str]) -> Column:
    return F.expr(
        "array("
        + ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in names)
        + ")"
    )
