"""Query digests: each collection's slow statements aggregated by query shape, and the derived reports.

An extreme value in one event never fails a query. A total that overflows is null, and so is any
total that includes it; shares and ratios are computed from sums of doubles.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.functions.plan_text import PLAN_SUFFIX, extract_query_id
from slowfleet.functions.statements import is_explainable
from slowfleet.operators.events import (
    IS_VALID_SQL,
    SHAPE_KEYS,
    StagedStatements,
    collections_fit_in_task,
    stage_by_shape,
    referenced_tables,
    deduplicate_events,
    get_valid_events,
)
from slowfleet.scaling.groups import groups_fit_in_task
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.percentiles import Percentile, aggregate_with_percentiles
from slowfleet.scaling.running import with_row_number
from slowfleet.scaling.staging import materialize, stage

# Event measure columns, keyed by their digest column prefix.
MEASURES = {
    "query_time": "query_time_us",
    "lock_time": "lock_time_us",
    "rows_sent": "rows_sent",
    "rows_examined": "rows_examined",
}
AGGREGATE_TEMPLATES = {
    "sum": "try_sum({0})",
    "min": "min({0})",
    "max": "max({0})",
    "mean": "try_divide(try_sum({0}), count({0}))",
}
PERCENTILES = {"median": 50, "p95": 95}

ANONYMOUS_DIGEST_SCHEMA = (
    "query_id string, fingerprint string, query_count bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "total_time_us bigint, min_time_us bigint, max_time_us bigint, median_time_us bigint, p95_time_us bigint, "
    "total_lock_us bigint, total_rows_sent bigint, total_rows_examined bigint, time_rank int"
)
ANONYMOUS_DIGEST_COLUMNS = [
    field.split()[0] for field in ANONYMOUS_DIGEST_SCHEMA.split(", ")
]


def count_and_time_aggs() -> list[Column]:
    """Return the `query_count` and `total_time_us` aggregates."""
    return [
        F.expr("count(*) AS query_count"),
        F.expr("try_sum(query_time_us) AS total_time_us"),
    ]


def sum_partial_totals(column: str) -> Column:
    """Sum partial totals, returning null if any of them overflowed."""
    return F.expr(f"if(count({column}) = count(*), try_sum({column}), NULL)")


def merge_count_and_time_aggs() -> list[Column]:
    """Return the aggregates that merge partial results of `count_and_time_aggs`."""
    return [
        F.expr("sum(query_count) AS query_count"),
        sum_partial_totals("total_time_us").alias("total_time_us"),
    ]


def first_last_seen_aggs() -> list[Column]:
    """Return the `first_seen` and `last_seen` aggregates."""
    return [F.expr("min(ts) AS first_seen"), F.expr("max(ts) AS last_seen")]


def slowest_event_agg() -> Column:
    """Return the `sample_event_id` aggregate, which selects the slowest event and breaks ties by lowest id."""
    return F.expr("min(struct(-query_time_us, event_id)).event_id AS sample_event_id")


def build_full_digest(events: DataFrame) -> DataFrame:
    """Return each collection's shapes with six statistics per measure, a sample event and a rank by total time."""
    aggregates = [
        F.expr("count(*) AS query_count"),
        *first_last_seen_aggs(),
        slowest_event_agg(),
    ]
    percentiles = {}
    for name, column in MEASURES.items():
        aggregates += [
            F.expr(f"{template.format(column)} AS {name}_{label}")
            for label, template in AGGREGATE_TEMPLATES.items()
        ]
        percentiles |= {
            f"{name}_{label}": Percentile(column, percent)
            for label, percent in PERCENTILES.items()
        }

    staged = stage_by_shape(
        get_valid_events(events), ["event_id", "ts", *MEASURES.values()]
    )
    return _build_ranked_digest(
        staged, aggregates, percentiles, "query_time_sum"
    ).selectExpr(
        *SHAPE_KEYS,
        "fingerprint",
        "query_count",
        "first_seen",
        "last_seen",
        "sample_event_id",
        "time_rank",
        *[
            f"{name}_{statistic}"
            for name in MEASURES
            for statistic in (*AGGREGATE_TEMPLATES, *PERCENTILES)
        ],
    )


def build_anonymous_digest(staged: StagedStatements) -> DataFrame:
    """Return the shareable digest of shaped statements: statistics and ranks, but nothing about any one statement."""
    aggregates = [
        *count_and_time_aggs(),
        *first_last_seen_aggs(),
        F.expr("min(query_time_us) AS min_time_us"),
        F.expr("max(query_time_us) AS max_time_us"),
        F.expr("try_sum(lock_time_us) AS total_lock_us"),
        F.expr("try_sum(rows_sent) AS total_rows_sent"),
        F.expr("try_sum(rows_examined) AS total_rows_examined"),
    ]
    percentiles = {
        f"{label}_time_us": Percentile("query_time_us", percent)
        for label, percent in PERCENTILES.items()
    }
    digest = _build_ranked_digest(staged, aggregates, percentiles, "total_time_us")
    return digest.select("collection_id", *ANONYMOUS_DIGEST_COLUMNS)


def _build_ranked_digest(
    staged: StagedStatements,
    aggregates: list[Column],
    percentiles: Mapping[str, Percentile],
    total_column: str,
) -> DataFrame:
    """Aggregate by shape, join the fingerprints and rank. A large collection of small shape groups is not split."""
    collections_fit = collections_fit_in_task(staged.events)
    shapes_fit = collections_fit or groups_fit_in_task(staged.events, SHAPE_KEYS)
    shape_stats = aggregate_with_percentiles(
        staged.events, SHAPE_KEYS, aggregates, percentiles, shapes_fit
    )
    digest = shape_stats.join(
        staged.shapes.select(*SHAPE_KEYS, "fingerprint").distinct(), SHAPE_KEYS
    )
    return with_time_rank(
        digest, total_column, collections_fit or collections_fit_in_task(staged.shapes)
    )


def with_time_rank(
    digest: DataFrame, total_column: str, fits_in_task: bool
) -> DataFrame:
    """Add `time_rank`, which ranks a collection's shapes by descending total and then by id."""
    return with_row_number(
        digest,
        ["collection_id"],
        [F.desc_nulls_first(total_column), "query_id"],
        "time_rank",
        fits=fits_in_task,
    )


def compute_shape_totals(events: DataFrame, *attributes: str | Column) -> DataFrame:
    """Return `query_count` and `total_time_us` per collection and shape, with the given shape attributes."""
    unique_events = deduplicate_events(events, "query_id", *attributes, "query_time_us")
    return unique_events.groupBy(
        *unique_events.drop("event_id", "query_time_us").columns
    ).agg(*count_and_time_aggs())


def compute_shape_medians(events: DataFrame, measure: str) -> DataFrame:
    """Return `query_count` and the `median` of one measure per collection and shape."""
    return aggregate_with_percentiles(
        deduplicate_events(events, "query_id", measure),
        SHAPE_KEYS,
        [F.expr("count(*) AS query_count")],
        {"median": Percentile(measure, 50)},
        collections_fit_in_task(events),
    )


def build_explain_statements(
    events: DataFrame, servers: DataFrame, as_json: bool = False
) -> DataFrame:
    """Build an EXPLAIN for the slowest event of each shape on a supported server. The output is not masked."""
    slowest_events = (
        get_valid_events(events)
        .groupBy(*SHAPE_KEYS)
        .agg(
            F.expr("min(struct(-query_time_us, event_id, db, sql_text)) AS sample"),
            F.bool_or(is_explainable(F.col("fingerprint"))).alias("explainable"),
        )
        .filter("explainable")
    )
    versions = servers.filter("supported").select("collection_id", "major_version")
    return lookup_join(slowest_events, versions, ["collection_id"]).selectExpr(
        *SHAPE_KEYS,
        "sample.event_id AS sample_event_id",
        "sample.db",
        "major_version",
        f"concat('{'EXPLAIN FORMAT=JSON' if as_json else 'EXPLAIN'} ', sample.sql_text) AS explain_text",
    )


def get_top_shapes_by_time(
    events: DataFrame, plan_files: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each collection's `top_n` shapes with their share of time, their tables and whether a plan exists."""
    table_names = referenced_tables()["table_name"].alias("table_names")
    unique_events = deduplicate_events(
        events,
        "query_id",
        "fingerprint",
        table_names,
        "query_time_us",
        "rows_sent",
        "rows_examined",
    )
    # One shape's table names can differ only in case and numbers, so the collected set stays small.
    digest = materialize(
        unique_events.groupBy(*SHAPE_KEYS, "fingerprint").agg(
            *count_and_time_aggs(),
            F.expr("sum(double(query_time_us)) AS time_us"),
            F.expr(
                "try_divide(sum(double(rows_examined)), sum(double(rows_sent))) AS examined_per_sent"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(table_names)))) AS table_names"
            ),
        )
    )
    # Spark also applies the row_number limit before the shuffle, so even a large collection shuffles few rows.
    rank_window = Window.partitionBy("collection_id").orderBy(
        F.desc_nulls_first("total_time_us"), "query_id"
    )
    top_shapes = (
        digest.withColumn("time_rank", F.row_number().over(rank_window))
        .filter(f"time_rank <= {top_n}")
        .withColumn("time_so_far", F.sum("time_us").over(rank_window))
    )
    totals = digest.groupBy("collection_id").agg(
        F.sum("time_us").alias("collection_time")
    )
    plans = (
        plan_files.filter(
            F.col("file_name").endswith(PLAN_SUFFIX) & (F.col("plan_text") != "")
        )
        .select(
            "collection_id",
            extract_query_id(F.col("file_name")).alias("query_id"),
            F.lit(True).alias("planned"),
        )
        .distinct()
    )
    return (
        top_shapes.join(totals, "collection_id")
        .join(plans, SHAPE_KEYS, "left")
        .selectExpr(
            "collection_id",
            "time_rank",
            "query_id",
            "fingerprint",
            "query_count",
            "total_time_us",
            "try_divide(time_us, collection_time) AS time_share",
            "try_divide(time_so_far, collection_time) AS cumulative_share",
            "examined_per_sent",
            "table_names",
            "planned IS NOT NULL AS has_plan",
        )
    )


def sample_per_shape(events: DataFrame, sample_size: int = 5) -> DataFrame:
    """Deterministically sample up to `sample_size` events per shape.

    The weights sum to the shape's event count. The output is not masked.
    """
    event_ids = stage(deduplicate_events(events, "query_id"))
    # Rank only the ids, with a limit that Spark also applies before the shuffle, then join the SQL text back.
    sample_window = Window.partitionBy(*SHAPE_KEYS).orderBy(
        F.md5(F.col("event_id").cast("string")), "event_id"
    )
    sampled_ids = event_ids.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).filter(f"sample_no <= {sample_size}")
    weights = event_ids.groupBy(*SHAPE_KEYS).agg(
        F.expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    sql_texts = events.filter(IS_VALID_SQL).select("event_id", "db", "sql_text")
    sample = lookup_join(sql_texts, sampled_ids.join(weights, SHAPE_KEYS), ["event_id"])
    return sample.select(
        "event_id", *SHAPE_KEYS, "sample_no", "db", "sql_text", "weight"
    ).distinct()
