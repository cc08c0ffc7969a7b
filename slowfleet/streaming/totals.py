"""Running totals of a stream of events, by query shape and by time window.

Spark's state store deduplicates events and holds the aggregates; each batch upserts the rows it changed.
There is no watermark, so late events always update their totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowfleet.filesystem import default_private_dir
from slowfleet.operators.digest import (
    count_and_time_aggs,
    first_last_seen_aggs,
    slowest_event_agg,
)
from slowfleet.operators.events import SHAPE_KEYS, deduplicate_events
from slowfleet.scaling.staging import new_scratch_path
from slowfleet.sinks.store import TableChange, Store, Table, read_table
from slowfleet.sources.exports import Exports
from slowfleet.streaming.runner import arriving, start_store_sink

RUNNING_DIGEST = Table(
    "running_digest",
    "collection_id bigint, query_id string, fingerprint string, query_count bigint, total_time_us bigint, "
    "max_time_us bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, sample_event_id bigint",
    replaced_by=("collection_id", "query_id"),
)
LOAD_WINDOWS = Table(
    "load_windows",
    "collection_id bigint, window_start timestamp_ntz, query_count bigint, total_time_us bigint, "
    "max_time_us bigint, total_lock_us bigint",
    replaced_by=("collection_id", "window_start"),
)


def start_running_digest(
    events: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates each collection's digest as events arrive."""
    digest = (
        deduplicate_events(events, "query_id", "fingerprint", "ts", "query_time_us")
        .groupBy(*SHAPE_KEYS, "fingerprint")
        .agg(
            *count_and_time_aggs(),
            F.max("query_time_us").alias("max_time_us"),
            *first_last_seen_aggs(),
            slowest_event_agg(),
        )
    )
    return _start_totals_sink(digest, RUNNING_DIGEST, store_dir, interval)


def start_load_windows(
    events: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate each collection's slow-query load over ten-minute event-time windows sliding every five minutes."""
    windows = (
        deduplicate_events(events, "ts", "query_time_us", "lock_time_us")
        .select(
            "*",
            F.window("ts", "10 minutes", "5 minutes")["start"].alias("window_start"),
        )
        .groupBy("collection_id", "window_start")
        .agg(
            *count_and_time_aggs(),
            F.expr("max(query_time_us) AS max_time_us"),
            F.expr("try_sum(coalesce(lock_time_us, 0)) AS total_lock_us"),
        )
    )
    return _start_totals_sink(windows, LOAD_WINDOWS, store_dir, interval)


def stream_running_digest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the running digest from the exported events, and return it."""
    output_dir = output_dir or new_scratch_path(spark, "running-digest")
    with arriving(
        Exports(spark, input_dir),
        "slow_events",
        default_private_dir(output_dir),
        interval,
    ) as events:
        start_running_digest(events, output_dir, interval).awaitTermination()
    return read_table(spark, output_dir, RUNNING_DIGEST)


def stream_load_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each collection's sliding load windows from the exported events, and return them."""
    output_dir = output_dir or new_scratch_path(spark, "load-windows")
    with arriving(
        Exports(spark, input_dir),
        "slow_events",
        default_private_dir(output_dir),
        interval,
    ) as events:
        start_load_windows(events, output_dir, interval).awaitTermination()
    return read_table(spark, output_dir, LOAD_WINDOWS)


def _start_totals_sink(
    totals: DataFrame, table: Table, store_dir: str, interval: str | None
) -> StreamingQuery:
    store = Store(totals.sparkSession, store_dir)
    return start_store_sink(
        totals, store, lambda batch: [TableChange(table, batch)], interval
    )
