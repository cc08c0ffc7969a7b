"""Break down each collection's slow query time by table, client, latency bucket and LIKE pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.functions.literals import literal_code
from slowfleet.functions.statements import is_write, like_patterns
from slowfleet.functions.text import parse_unsigned_integer
from slowfleet.operators.digest import (
    count_and_time_aggs,
    merge_count_and_time_aggs,
    compute_shape_totals,
    sum_partial_totals,
)
from slowfleet.operators.events import SHAPE_KEYS, referenced_tables, deduplicate_events
from slowfleet.operators.settings import audit_slow_log
from slowfleet.scaling.expressions import explode_non_null
from slowfleet.scaling.groups import groups_fit_in_task
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.percentiles import Percentile, aggregate_with_percentiles
from slowfleet.scaling.running import last_before, with_running_aggregates, sum_before
from slowfleet.scaling.staging import stage

MAX_LATENCY_BUCKET = 7
THRESHOLDS_MS = (100, 500, 1000, 2000, 5000, 10000)


def aggregate_load_by_table(events: DataFrame) -> DataFrame:
    """Aggregate queries, writes, query time and lock time per table. An event counts fully for each of its tables."""
    deduplicated = deduplicate_events(
        events,
        "query_id",
        "query_time_us",
        "lock_time_us",
        is_write(F.col("fingerprint")).alias("is_write"),
        referenced_tables().alias("tables"),
    )
    table_load = (
        explode_non_null(deduplicated, "tables", "touched")
        .groupBy("collection_id", "touched.db", "touched.table_name")
        .agg(
            F.expr("count(DISTINCT query_id) AS shape_count"),
            F.expr("count(*) AS query_count"),
            F.expr("count_if(is_write) AS write_count"),
            F.expr("try_sum(query_time_us) AS total_time_us"),
            F.expr("try_sum(coalesce(lock_time_us, 0)) AS total_lock_us"),
        )
    )
    tie_start_sql = "if(tables_before > 0 AND total_time_us <=> previous_total, NULL, tables_before)"
    ranked = with_running_aggregates(
        table_load,
        ["collection_id"],
        [F.desc_nulls_first("total_time_us"), "db", "table_name"],
        {
            "tables_before": sum_before(F.lit(1)),
            "previous_total": last_before(F.col("total_time_us")),
        },
        {"tie_start": last_before(F.expr(tie_start_sql))},
    )
    return ranked.selectExpr(
        *table_load.columns,
        f"CAST(coalesce({tie_start_sql}, tie_start) + 1 AS int) AS load_rank",
    )


def rollup_load_by_client(events: DataFrame) -> DataFrame:
    """Return subtotals by collection (depth 0), database (1), user (2) and client host (3)."""
    rollup_cols = ["db", "user_name", "client_host"]
    deduplicated = deduplicate_events(
        events, "query_id", *rollup_cols, "query_time_us", "rows_examined"
    )
    rows_examined_agg = F.expr("try_sum(coalesce(rows_examined, 0)) AS rows_examined")
    partial_totals = deduplicated.groupBy(*SHAPE_KEYS, *rollup_cols).agg(
        *count_and_time_aggs(), rows_examined_agg
    )
    grouping_sets = [
        ["collection_id", *rollup_cols[:depth]] for depth in range(len(rollup_cols) + 1)
    ]
    totals = partial_totals.groupingSets(
        grouping_sets, "collection_id", *rollup_cols
    ).agg(
        F.expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth"),
        F.expr("count(DISTINCT query_id) AS shape_count"),
        *merge_count_and_time_aggs(),
        sum_partial_totals("rows_examined").alias("total_rows_examined"),
    )
    return totals.select(
        "collection_id",
        "depth",
        *rollup_cols,
        "query_count",
        "shape_count",
        "total_time_us",
        "total_rows_examined",
    )


def build_latency_histogram(events: DataFrame) -> DataFrame:
    """Return a log10 histogram of query time per shape: bucket 0 is under 10 microseconds and 7 is 10 s or more."""
    bucket = F.expr(
        f"least(length(CAST(query_time_us AS string)) - 1, {MAX_LATENCY_BUCKET}) AS bucket"
    )
    shape_query_count = F.sum("query_count").over(Window.partitionBy(*SHAPE_KEYS))
    return compute_shape_totals(events, bucket).withColumn(
        "count_share", F.col("query_count") / shape_query_count
    )


def find_latency_outliers(
    events: DataFrame, min_events: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Return the events that exceed their shape's median by more than `mad_threshold` median absolute deviations."""
    deduplicated = stage(
        deduplicate_events(events, "query_id", "query_time_us", "lock_time_us")
    )
    fits_in_task = groups_fit_in_task(deduplicated, SHAPE_KEYS)
    count_aggs = [F.expr("count(*) AS events")]
    medians = aggregate_with_percentiles(
        deduplicated,
        SHAPE_KEYS,
        count_aggs,
        {"median_us": Percentile("query_time_us", 50)},
        fits_in_task,
    )
    abs_deviations = lookup_join(
        deduplicated, medians.filter(f"events >= {min_events}"), SHAPE_KEYS
    ).selectExpr(*SHAPE_KEYS, "median_us", "abs(query_time_us - median_us) AS distance")
    mad_by_shape = aggregate_with_percentiles(
        abs_deviations,
        [*SHAPE_KEYS, "median_us"],
        count_aggs,
        {"deviation_us": Percentile("distance", 50)},
        fits_in_task,
    )
    return (
        lookup_join(deduplicated, mad_by_shape, SHAPE_KEYS)
        .filter(
            f"query_time_us - median_us > try_multiply(deviation_us, {mad_threshold})"
        )
        .selectExpr(
            "event_id",
            *SHAPE_KEYS,
            "query_time_us",
            "median_us",
            "deviation_us",
            "coalesce(lock_time_us > query_time_us DIV 2, false) AS lock_bound",
        )
    )


def aggregate_like_patterns(events: DataFrame) -> DataFrame:
    """Return the event count and total query time per shape and masked LIKE pattern."""
    pattern_codes = F.array_distinct(
        F.transform(like_patterns(F.col("sql_text")), literal_code)
    )
    like_events = events.filter(F.col("sql_text").rlike("(?i)like"))
    return (
        explode_non_null(
            deduplicate_events(
                like_events, "query_id", "query_time_us", pattern_codes.alias("codes")
            ),
            "codes",
            "code",
        )
        .groupBy(
            *SHAPE_KEYS,
            "code",
            F.expr("left(code, 1) IN ('%', '_') AS leading_wildcard"),
        )
        .agg(*count_and_time_aggs())
    )


def simulate_slow_log_thresholds(events: DataFrame, servers: DataFrame) -> DataFrame:
    """Return how much of each collection's slow log would be retained at six values of `long_query_time`."""
    threshold_filters = {
        threshold: f"query_time_us > {threshold * 1000}" for threshold in THRESHOLDS_MS
    }
    retained_aggs_sql = ", ".join(
        f"struct({threshold} AS threshold_ms, count_if({condition}) AS events, sum(if({condition}, query_time_us, 0D)) time_us)"
        for threshold, condition in threshold_filters.items()
    )
    retained_totals = (
        deduplicate_events(events, "query_id", "query_time_us")
        .groupBy(*SHAPE_KEYS)
        .agg(
            F.expr("sum(double(query_time_us)) AS all_time_us"),
            F.expr(f"array({retained_aggs_sql}) AS kept"),
        )
        .selectExpr("collection_id", "all_time_us", "inline(kept)")
        .groupBy("collection_id", "threshold_ms")
        .agg(
            F.expr("sum(events) AS kept_events"),
            F.expr("count_if(events > 0) AS kept_shapes"),
            F.expr("try_divide(sum(time_us), sum(all_time_us)) AS kept_time_share"),
        )
    )
    return retained_totals.join(audit_slow_log(servers), "collection_id").selectExpr(
        *retained_totals.columns,
        "threshold_ms / 1000 < long_query_time AS below_configured",
    )


def compute_sort_pressure(
    events: DataFrame, servers_with_metrics: DataFrame
) -> DataFrame:
    """Return each collection's sort and temporary table limits, disk spill metrics and time in slow queries that sort."""
    has_sort = F.col("fingerprint").rlike(" (?:order|group) by ").alias("sorts")
    sort_totals = (
        compute_shape_totals(events, has_sort)
        .groupBy("collection_id")
        .agg(
            F.expr("count_if(sorts) AS sorting_shapes"),
            sum_partial_totals("if(sorts, total_time_us, 0)").alias("sorting_time_us"),
            sum_partial_totals("total_time_us").alias("all_time_us"),
        )
    )
    tmp_limit, heap_limit = (
        parse_unsigned_integer(F.col(name))
        for name in ("tmp_table_size", "max_heap_table_size")
    )
    return servers_with_metrics.join(sort_totals, "collection_id", "left").select(
        "collection_id",
        F.when(tmp_limit < heap_limit, tmp_limit)
        .when(heap_limit <= tmp_limit, heap_limit)
        .alias("memory_table_limit"),
        parse_unsigned_integer(F.col("sort_buffer_size")).alias("sort_buffer_size"),
        "tmp_tables_on_disk_perc",
        "sort_merge_passes_per_sec",
        F.expr("coalesce(sorting_shapes, 0) AS sorting_shapes"),
        F.expr("if(sorting_shapes IS NULL, 0, sorting_time_us) AS sorting_time_us"),
        F.expr("try_divide(sorting_time_us, all_time_us) AS sorting_share"),
    )
