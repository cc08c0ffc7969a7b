"""Queries on the tables that the workload references, their definitions and their indexes."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.operators import (
    advice,
    column_usage,
    costs,
    dependencies,
    history,
    indexes,
    tables,
)
from slowfleet.plans.inputs import Fleet


def query_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tables referenced by each query shape, which determine the definitions to collect."""
    return tables.tables_by_shape(Fleet(spark, input_dir).events)


def schema_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    """The SHOW CREATE TABLE command for each table in a collection's slow workload."""
    return tables.with_schema_command(
        tables.workload_tables(Fleet(spark, input_dir).events)
    )


def dedupe_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lines of each collection's schema script, deduplicated, sorted and numbered."""
    return tables.clean_scripts(Fleet(spark, input_dir).table("script_lines"))


def table_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tables referenced by each collection's cleaned schema script, in script order."""
    entries = tables.with_table_entry(dedupe_statements(spark, input_dir))
    return entries.filter("table_entry IS NOT NULL").drop("command_text")


def schema_info(
    spark: SparkSession, input_dir: str, allow_refresh: bool = False
) -> DataFrame:
    """Return each table in the slow workload with its definition, unless the definition is missing or deferred.

    Definitions are deferred if reading them would refresh statistics; `allow_refresh` permits this for all servers.
    """
    fleet = Fleet(spark, input_dir)
    deferred = None if allow_refresh else tables.deferred_collections(fleet.servers)
    return tables.with_definitions(
        tables.workload_tables(fleet.events), fleet.definitions, deferred
    )


def schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the columns, indexes and options that changed between a server's consecutive collections."""
    fleet = Fleet(spark, input_dir)
    return history.changed_definitions(
        fleet.definitions, history.with_previous_run(fleet.runs)
    )


def view_base_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively resolve each view to its base tables, whose definitions a review also needs."""
    return dependencies.resolve_view_base_tables(Fleet(spark, input_dir).definitions)


def cascade_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tables that a delete can affect through cascading foreign keys, to help explain slow deletes."""
    return dependencies.find_delete_cascades(Fleet(spark, input_dir).definitions)


def table_join_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the tables that slow statements access together on each server, so they can be reviewed as a unit."""
    return dependencies.group_co_accessed_tables(Fleet(spark, input_dir).events)


def index_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every index in the collected definitions, with its type and columns."""
    return indexes.list_indexes(Fleet(spark, input_dir).definitions)


def redundant_indexes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the indexes made redundant by another index on the same table."""
    return indexes.find_redundant_indexes(index_inventory(spark, input_dir))


def index_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each index's usage in the slow workload, including unused indexes."""
    fleet = Fleet(spark, input_dir)
    return indexes.aggregate_usage_by_index(
        indexes.list_indexes(fleet.definitions), fleet.accesses, fleet.events
    )


def query_column_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the base columns each shape filters, joins, groups and sorts on, resolving aliases, subqueries and views."""
    fleet = Fleet(spark, input_dir)
    return column_usage.resolve_columns(fleet.events, fleet.definitions)


def index_advice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend the three new indexes that would save each server the most slow query time, with their DDL."""
    fleet = Fleet(spark, input_dir)
    column_stats = fleet.table("column_stats")
    table_sizes = costs.table_sizes(fleet.table("cost_rows"))
    return advice.propose_indexes(
        fleet.events,
        fleet.runs,
        fleet.definitions,
        column_stats,
        table_sizes,
        fleet.accesses,
    )
