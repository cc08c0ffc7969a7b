"""Recommend the new indexes that would reduce each server's slow query time the most.

An index reduces the rows a statement scans by a reduction factor: the product of the distinct counts
of its leading columns used in equality predicates, times three if a range column follows, capped at
the table's row count. If the best existing index has the factor `baseline`, the statement saves
the fraction 1 - baseline / factor of its time. The savings are estimates for ranking proposals.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.definitions import declared_columns, is_table
from slowfleet.functions.index_search import RANGE_FACTOR, best_index
from slowfleet.functions.statements import quote_identifier
from slowfleet.operators.column_usage import (
    VARIANT_KEY,
    resolve_columns_by_variant,
    variant,
)
from slowfleet.operators.events import SHAPE_KEYS, TABLE_KEYS, deduplicate_events
from slowfleet.operators.fleet_wide import with_server_name
from slowfleet.operators.history import RUN
from slowfleet.operators.indexes import list_indexes
from slowfleet.operators.plan_analysis import key_by_query_id, is_full_scan
from slowfleet.operators.tables import quoted_table
from slowfleet.scaling.expressions import with_pushdown_barrier
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import flat_map_sorted_groups
from slowfleet.scaling.staging import materialize

SERVER_TABLE_KEY = ["server_name", "db", "table_name"]
DEMAND_COLUMNS = ["equal", "factors", "ranged", "table_rows", "baseline", "saved"]
DEFAULT_DISTINCT_COUNT = 10
# TEXT and BLOB columns require a prefix index. This length fits the key length limit in every version.
PREFIX_LENGTH = 191


def propose_indexes(
    events: DataFrame,
    runs: DataFrame,
    definitions: DataFrame,
    column_stats: DataFrame,
    sizes: DataFrame,
    accesses: DataFrame,
    max_per_server: int = 3,
) -> DataFrame:
    """Return each server's best new indexes, with the incremental `saving_us` over higher-ranked proposals.

    All of a server's collections are evaluated against the latest table definitions, each using its own statistics.
    A statement is credited to its best proposal only. Proposals that save less than a microsecond are omitted.
    """
    tables = materialize(_get_latest_definitions(definitions, runs))
    query_times = deduplicate_events(events, "query_id", variant(), "query_time_us")
    totals = query_times.groupBy(*VARIANT_KEY).agg(
        F.expr("sum(double(query_time_us)) AS time_us")
    )
    workload = with_server_name(
        totals, runs.select("collection_id", "server_name").distinct()
    )
    # Use a numeric surrogate key for the variant from here on, since its hashes don't compress.
    workload = materialize(
        workload.withColumn("statement_no", F.monotonically_increasing_id())
    )
    predicates = _aggregate_predicates(
        resolve_columns_by_variant(events, definitions)
    ).join(workload, VARIANT_KEY)
    demands = _build_demands(
        predicates, tables, _aggregate_table_stats(column_stats, sizes)
    )

    proposals = []
    for rank in range(1, max_per_server + 1):
        demands = materialize(demands)
        selected_indexes = materialize(_select_best_index_per_server(demands))
        proposals.append(selected_indexes.withColumn("advice_rank", F.lit(rank)))
        demands = _update_savings(demands, selected_indexes)

    full_scans = (
        key_by_query_id(accesses).filter(is_full_scan()).join(workload, SHAPE_KEYS)
    )
    scanned_tables = (
        full_scans.select("server_name", "table_name")
        .distinct()
        .withColumn("scanned", F.lit(True))
    )
    column_defs = F.expr(
        "transform(chosen, key -> filter(columns, one -> lower(one.column_name) = key)[0])"
    )
    return (
        reduce(DataFrame.unionByName, proposals)
        .join(tables, SERVER_TABLE_KEY)
        .join(scanned_tables, ["server_name", "table_name"], "left")
        .select(
            "server_name",
            "advice_rank",
            "db",
            "table_name",
            column_defs["column_name"].alias("index_columns"),
            "saving_us",
            F.col("scanned").isNotNull().alias("scan_seen"),
            _add_index_command(column_defs).alias("command_text"),
        )
    )


def _get_latest_definitions(definitions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest definition per server and table, with its `columns` and the column keys of its `indexes`."""
    latest = (
        lookup_join(
            definitions.filter("ddl IS NOT NULL"), runs.select(*RUN), ["collection_id"]
        )
        .groupBy(*SERVER_TABLE_KEY)
        .agg(F.expr("max(struct(collected_at, collection_id, ddl)) AS latest"))
        .select(*SERVER_TABLE_KEY, "latest.*")
    )
    latest = materialize(latest.filter(is_table(F.col("ddl"))))
    keys = F.transform(
        "index_columns",
        lambda entry: F.lower(F.regexp_replace(entry, r"(?:\(\d+\))?(?: DESC)?\z", "")),
    )
    btree_indexes = list_indexes(latest).filter(
        "index_kind NOT IN ('fulltext', 'spatial')"
    )
    indexes = btree_indexes.groupBy(*TABLE_KEYS).agg(
        F.collect_list(keys).alias("indexes")
    )
    columns = declared_columns(F.col("ddl")).alias("columns")
    return latest.join(indexes, TABLE_KEYS, "left").select(
        *SERVER_TABLE_KEY, columns, "indexes"
    )


def _aggregate_predicates(usages: DataFrame) -> DataFrame:
    """Return one row per variant and table, with its equality columns (`equalities`) and range keys (`ranges`)."""
    filter_template = (
        "filter(uses, one -> one.usage = counted_usage AND one.comparison = '{}')"
    )
    return (
        usages.filter(
            "usage IN ('filter', 'join') AND comparison IN ('equality', 'range')"
        )
        .groupBy(*VARIANT_KEY, "db", "table_name")
        .agg(
            F.expr(
                "collect_list(struct(column_name, verified, usage, comparison)) AS uses"
            ),
            # A table with its own filters drives the join; otherwise it is looked up by its join keys.
            F.expr("if(bool_or(usage = 'filter'), 'filter', 'join') AS counted_usage"),
        )
        .selectExpr(
            "* EXCEPT (uses, counted_usage)",
            f"transform({filter_template.format('equality')}, one -> (one.column_name, one.verified)) AS equalities",
            f"transform({filter_template.format('range')}, one -> lower(one.column_name)) AS ranges",
        )
    )


def _aggregate_table_stats(column_stats: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return one row per collection and table, with the known `counts` of distinct values and `table_rows`."""
    return (
        column_stats.withColumnRenamed("row_count", "table_rows")
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy(*TABLE_KEYS)
        .agg(
            F.expr(
                "collect_set((column_name, distinct_count)) FILTER (WHERE distinct_count > 0) AS counts"
            ),
            F.expr("max(table_rows) FILTER (WHERE table_rows > 0) AS table_rows"),
        )
    )


def _build_demands(
    predicates: DataFrame, tables: DataFrame, table_stats: DataFrame
) -> DataFrame:
    """Return one index demand per statement and table, with the fields of `index_search.IndexDemand`.

    Demands for which no new index could outperform an existing one are dropped, since they yield no savings.
    """
    counts_sql = "filter(counts, one -> exists(equalities.column_name, name -> lower(name) = lower(one.column_name)))"
    with_stats = lookup_join(predicates, table_stats, TABLE_KEYS, "left").withColumn(
        "counts", F.expr(counts_sql)
    )
    table_schemas = tables.selectExpr(
        *SERVER_TABLE_KEY, "columns.column_name AS column_names", "indexes"
    )
    product_sql = "aggregate(factors, 1d, (so_far, factor) -> so_far * factor)"
    demands = (
        lookup_join(with_stats, table_schemas, SERVER_TABLE_KEY)
        .withColumn(
            "narrowing",
            F.sort_array(
                F.array_distinct(
                    F.flatten(F.transform("equalities", _equality_reduction_factor))
                )
            ),
        )
        .withColumns(
            {
                "equal": F.col("narrowing.key"),
                "factors": F.col("narrowing.factor"),
                "ranged": F.sort_array(
                    F.array_intersect("ranges", F.transform("column_names", F.lower))
                ),
                "table_rows": F.coalesce(
                    F.col("table_rows").cast("double"), F.lit(float("inf"))
                ),
                "saved": F.lit(0.0),
            }
        )
        .withColumn(
            "baseline",
            with_pushdown_barrier(
                F.greatest(
                    F.array_max(F.transform("indexes", _index_reduction_factor)),
                    F.lit(1.0),
                )
            ),
        )
        .select("statement_no", *SERVER_TABLE_KEY, *DEMAND_COLUMNS, "time_us")
    )
    return demands.filter(
        f"baseline < least({product_sql} * if(size(ranged) > 0, {RANGE_FACTOR}, 1), table_rows)"
    )


def _equality_reduction_factor(equality: Column) -> Column:
    """Return an array of (key, factor) for an equality predicate's column, empty if the column no longer exists."""
    key = F.lower(equality["column_name"])
    current_name = F.get(F.filter("column_names", lambda name: F.lower(name) == key), 0)
    lookup_name = F.when(equality["verified"], equality["column_name"]).otherwise(
        current_name
    )
    known_counts = F.filter(
        "counts", lambda entry: entry["column_name"] == lookup_name
    )["distinct_count"]
    counts = F.when(F.size(known_counts) > 0, known_counts).otherwise(
        F.lit([DEFAULT_DISTINCT_COUNT])
    )
    factors = F.transform(
        counts,
        lambda count: F.struct(key.alias("key"), count.cast("double").alias("factor")),
    )
    return F.filter(factors, lambda _: current_name.isNotNull())


def _index_reduction_factor(index: Column) -> Column:
    """Return the reduction factor that an index on the given column keys achieves for a demand."""

    def accumulate(acc: Column, key: Column) -> Column:
        distinct_count = F.get(
            "factors", F.array_position("equal", key).cast("int") - 1
        )
        key_factor = F.coalesce(
            distinct_count,
            F.when(F.array_contains("ranged", key), RANGE_FACTOR),
            F.lit(1),
        )
        updated = F.struct(
            (acc["factor"] * key_factor).alias("factor"),
            distinct_count.isNotNull().alias("goes_on"),
        )
        return F.when(acc["goes_on"], updated).otherwise(acc)

    initial = F.struct(F.lit(1.0).alias("factor"), F.lit(True).alias("goes_on"))
    return F.least(F.aggregate(index, initial, accumulate)["factor"], "table_rows")


def _select_best_index_per_server(demands: DataFrame) -> DataFrame:
    """Aggregate identical demands, find the best index per table, and keep the one that saves most per server."""
    demand_totals = demands.groupBy(*SERVER_TABLE_KEY, *DEMAND_COLUMNS).agg(
        F.sum("time_us").alias("time_us")
    )
    schema = "server_name string, db string, table_name string, chosen array<string>, saving_us double"
    return (
        flat_map_sorted_groups(
            demand_totals, SERVER_TABLE_KEY, DEMAND_COLUMNS, best_index, schema
        )
        .filter("saving_us >= 1")
        .groupBy("server_name")
        .agg(
            F.expr(
                "min_by((db, table_name, chosen, saving_us), (-saving_us, db, table_name)) AS best"
            )
        )
        .select("server_name", "best.*")
    )


def _update_savings(demands: DataFrame, selected_indexes: DataFrame) -> DataFrame:
    """Update the `saved` fraction of statements that benefit from the selected indexes, across all their tables."""
    fraction = 1 - F.col("baseline") / _index_reduction_factor(F.col("chosen"))
    savings = lookup_join(demands, selected_indexes, SERVER_TABLE_KEY).select(
        "statement_no", fraction.alias("share")
    )
    with_savings = demands.join(savings, "statement_no", "left")
    return with_savings.withColumn("saved", F.greatest("saved", "share")).drop("share")


def _add_index_command(columns: Column) -> Column:
    def format_key_part(column: Column) -> Column:
        prefix = F.when(
            column["column_type"].rlike("(?:text|blob)$"), f"({PREFIX_LENGTH})"
        )
        return F.concat_ws("", quote_identifier(column["column_name"]), prefix)

    key_parts = F.array_join(F.transform(columns, format_key_part), ", ")
    return F.format_string("ALTER TABLE %s ADD INDEX (%s)", quoted_table(), key_parts)
