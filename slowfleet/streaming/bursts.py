"""Detect incidents by sessionizing each server's slow statements into bursts with a one-minute inactivity gap.

Events in the same clock minute always belong to the same burst, so they are pre-aggregated by minute.
Sessionization then runs on at most one row per minute, regardless of event volume. Each micro-batch
reads only the date partitions covered by its events and their adjacent bursts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowfleet.filesystem import default_private_dir
from slowfleet.functions.times import MICROS_PER_SECOND, epoch_micros
from slowfleet.operators.digest import (
    count_and_time_aggs,
    merge_count_and_time_aggs,
    first_last_seen_aggs,
)
from slowfleet.operators.events import deduplicate_events
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.running import last_before, with_running_aggregates
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.store import TableChange, Store, Table, read_table
from slowfleet.sources.exports import Exports
from slowfleet.streaming.runner import arriving, start_store_sink

BURST_GAP_SECONDS = 60
MIN_BURST_EVENTS = 10

MINUTE_KEYS = ["collection_id", "minute"]
BURST_KEYS = ["collection_id", "first_minute"]
MINUTE_LOAD = Table(
    "minute_load",
    "collection_id bigint, event_day date, minute bigint, query_id string, query_count bigint, total_time_us bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz",
    partitioned_by="event_day",
)
BURSTS = Table(
    "bursts",
    "collection_id bigint, first_minute bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, "
    "query_count bigint, shape_count bigint, total_time_us bigint",
    replaced_by=tuple(BURST_KEYS),
)


def start_burst_detection(
    events: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the bursts table. Late events may extend or merge bursts, replacing their rows."""
    store = Store(events.sparkSession, store_dir)
    minute = F.floor(
        epoch_micros(F.col("ts")) / (BURST_GAP_SECONDS * MICROS_PER_SECOND)
    ).alias("minute")

    def compute_changes(batch: DataFrame) -> list[TableChange]:
        by_minute = batch.groupBy(
            *MINUTE_KEYS, F.col("ts").cast("date").alias("event_day"), "query_id"
        )
        new_load = materialize(
            by_minute.agg(*count_and_time_aggs(), *first_last_seen_aggs())
        )
        affected_days = _find_affected_days(
            new_load, store.read(BURSTS, within=new_load.select("collection_id"))
        )
        existing_load = store.read(MINUTE_LOAD, within=affected_days)
        minute_load = new_load.withColumn("is_new", F.lit(True)).unionByName(
            existing_load.withColumn("is_new", F.lit(False))
        )
        burst_minutes = materialize(_get_changed_burst_minutes(minute_load))
        bursts = (
            lookup_join(minute_load, burst_minutes, MINUTE_KEYS)
            .groupBy(*BURST_KEYS)
            .agg(
                F.expr("min(first_seen) AS burst_start"),
                F.expr("max(last_seen) AS burst_end"),
                F.expr("count(DISTINCT query_id) AS shape_count"),
                *merge_count_and_time_aggs(),
            )
        )
        superseded_keys = burst_minutes.selectExpr(
            "collection_id", "minute AS first_minute"
        )
        return [
            TableChange(MINUTE_LOAD, new_load),
            TableChange(BURSTS, bursts, cleared=superseded_keys),
        ]

    return start_store_sink(
        deduplicate_events(events, "query_id", "ts", "query_time_us", minute),
        store,
        compute_changes,
        interval,
    )


def read_bursts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the current bursts, including those still in progress."""
    return read_table(spark, store_dir, BURSTS).drop("first_minute")


def stream_slow_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the bursts table from the exported events and return it."""
    output_dir = output_dir or new_scratch_path(spark, "bursts")
    with arriving(
        Exports(spark, input_dir),
        "slow_events",
        default_private_dir(output_dir),
        interval,
    ) as events:
        start_burst_detection(events, output_dir, interval).awaitTermination()
    return read_bursts(spark, output_dir)


def _find_affected_days(new_load: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return the (collection_id, event_day) pairs covering all events that could share a burst with new events.

    Such events belong either to a stored burst or to a session below the minimum event count, which
    lasts a few minutes at most.
    """

    def explode_days_sql(start: str, end: str) -> str:
        return f"explode(sequence(unix_date(date({start})), unix_date(date({end})))) AS day"

    margin = f"INTERVAL {BURST_GAP_SECONDS * MIN_BURST_EVENTS} SECONDS"
    nearby_days = new_load.selectExpr(
        "collection_id",
        explode_days_sql(f"first_seen - {margin}", f"last_seen + {margin}"),
    ).distinct()
    overlapping_bursts = bursts.selectExpr(
        "*", explode_days_sql("burst_start", "burst_end")
    ).join(nearby_days, nearby_days.columns, "left_semi")
    burst_days = (
        overlapping_bursts.drop("day")
        .distinct()
        .selectExpr("collection_id", explode_days_sql("burst_start", "burst_end"))
    )
    return nearby_days.unionAll(burst_days).selectExpr(
        "collection_id", "date_from_unix_date(day) AS event_day"
    )


def _get_changed_burst_minutes(minute_load: DataFrame) -> DataFrame:
    """Return (collection_id, minute, first_minute) for bursts that contain a new event."""
    minute_totals = minute_load.groupBy(*MINUTE_KEYS).agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(query_count) AS events"),
        F.expr("bool_or(is_new) AS is_new"),
    )
    session_start_sql = f"if(first_seen <= previous_seen + INTERVAL {BURST_GAP_SECONDS} SECONDS, NULL, minute)"
    sessionized = with_running_aggregates(
        minute_totals,
        ["collection_id"],
        ["minute"],
        {"previous_seen": last_before(F.col("last_seen"))},
        {"open_burst": last_before(F.expr(session_start_sql))},
    ).withColumn("first_minute", F.expr(f"coalesce({session_start_sql}, open_burst)"))
    change_flags = sessionized.groupBy(*BURST_KEYS).agg(
        F.expr(f"bool_or(is_new) AND sum(events) >= {MIN_BURST_EVENTS} AS changed")
    )
    return lookup_join(
        sessionized, change_flags.filter("changed"), BURST_KEYS, "left_semi"
    ).select(*MINUTE_KEYS, "first_minute")
