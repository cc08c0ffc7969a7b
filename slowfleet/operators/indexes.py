"""Index inventory, redundancy detection and workload usage for the collected table definitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.functions.definitions import (
    index_columns,
    index_kind,
    index_lines,
    index_name,
    is_table,
)
from slowfleet.operators.digest import compute_shape_totals
from slowfleet.operators.events import SHAPE_KEYS, TABLE_KEYS
from slowfleet.operators.plan_analysis import key_by_query_id
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import repartition_if_small

# All leftmost prefixes of `index_columns`.
COLUMN_PREFIXES_SQL = (
    "transform(index_columns, (_, last) -> slice(index_columns, 1, last + 1))"
)


def list_indexes(definitions: DataFrame) -> DataFrame:
    """Return each table's indexes with their kind and columns. For duplicate names, keep the first complete line."""
    tables = repartition_if_small(
        definitions.filter(is_table(F.col("ddl"))), *TABLE_KEYS
    )
    line = F.col("line")
    parsed = F.struct(
        "line_no",
        index_kind(line).alias("index_kind"),
        index_columns(line).alias("index_columns"),
    )
    return (
        tables.select(
            *TABLE_KEYS,
            F.posexplode(index_lines(F.col("ddl"))).alias("line_no", "line"),
        )
        .select(
            *TABLE_KEYS, index_name(line).alias("index_name"), parsed.alias("parsed")
        )
        .groupBy(*TABLE_KEYS, "index_name")
        .agg(
            F.expr(
                "min(parsed) FILTER (WHERE parsed.index_columns IS NOT NULL) AS first_line"
            )
        )
        .filter("first_line IS NOT NULL")
        .select(
            *TABLE_KEYS,
            "index_name",
            "first_line.index_kind",
            "first_line.index_columns",
        )
    )


def find_redundant_indexes(indexes: DataFrame) -> DataFrame:
    """Return the plain indexes that are a leftmost prefix of another B-tree index on the same table.

    Among identical indexes, one is not reported as a duplicate.
    """
    # Partition by table and column prefix, so a window's size is bounded by the line count of one definition.
    prefix_window = Window.partitionBy(*TABLE_KEYS, "prefix")
    widest_index = F.min(F.expr("struct(-size(index_columns), index_name)")).over(
        prefix_window
    )["index_name"]
    first_constraint = F.min(
        F.expr("if(index_kind != 'plain', index_name, NULL)")
    ).over(prefix_window)
    return (
        indexes.filter("index_kind IN ('primary', 'unique', 'plain')")
        .withColumn("prefix", F.expr(f"explode({COLUMN_PREFIXES_SQL})"))
        .withColumn(
            "covered_by",
            F.when(widest_index != F.col("index_name"), widest_index).otherwise(
                first_constraint
            ),
        )
        .filter(
            "index_kind = 'plain' AND prefix = index_columns AND covered_by IS NOT NULL"
        )
        .select(*TABLE_KEYS, "index_name", "index_columns", "covered_by")
    )


def aggregate_usage_by_index(
    indexes: DataFrame, accesses: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the plan count, query count and total time per index. Plans omit the database, so it is not a join key."""
    index_keys = ["collection_id", "table_name", "index_name"]
    index_usage = (
        key_by_query_id(accesses)
        .filter("index_name IS NOT NULL")
        .select(*index_keys, "query_id")
        .distinct()
        .join(compute_shape_totals(events), SHAPE_KEYS, "left")
        .groupBy(*index_keys)
        .agg(
            F.expr("count(*) AS plan_count"),
            F.expr("sum(query_count) AS query_count"),
            F.expr(
                "if(count(total_time_us) = count(query_count), try_sum(total_time_us), NULL) AS total_time_us"
            ),
        )
    )
    return lookup_join(indexes, index_usage, index_keys, "left").selectExpr(
        *TABLE_KEYS,
        "index_name",
        "index_kind",
        "coalesce(plan_count, 0) AS plan_count",
        "coalesce(query_count, 0) AS query_count",
        "if(query_count IS NULL, 0, total_time_us) AS total_time_us",
    )
