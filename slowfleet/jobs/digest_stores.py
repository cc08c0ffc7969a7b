"""Incrementally updated digest tables: the latest digest per server and a daily history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.functions.times import epoch_micros
from slowfleet.operators.digest import (
    count_and_time_aggs,
    merge_count_and_time_aggs,
    first_last_seen_aggs,
    compute_shape_totals,
)
from slowfleet.operators.events import deduplicate_events
from slowfleet.operators.fleet_wide import with_server_name
from slowfleet.operators.history import RUN, newest_runs
from slowfleet.plans.inputs import Fleet
from slowfleet.scaling.groups import broadcast_if_small
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import materialize, new_scratch_path, stage
from slowfleet.sinks.store import TableChange, Store, Table, read_table
from slowfleet.sources.deliveries import split_into_batches

LATEST_RUNS = Table(
    "latest_runs",
    "collection_id bigint, server_name string, collected_at timestamp_ntz",
    replaced_by=("server_name",),
    partitioned_by="server_name",
)
LATEST_DIGEST = Table(
    "latest_digest",
    "server_name string, query_id string, collection_id bigint, fingerprint string, query_count bigint, "
    "total_time_us bigint",
    replaced_by=("server_name",),
    partitioned_by="server_name",
)
DAILY_HISTORY = Table(
    "daily_history",
    "server_name string, event_day date, query_id string, query_count bigint, total_time_us bigint, "
    "max_time_us bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    replaced_by=("server_name", "event_day", "query_id"),
    partitioned_by="event_day",
)
MERGED_EVENTS = Table(
    "merged_events", "event_id bigint, event_day date", partitioned_by="event_day"
)


def publish_latest(runs: DataFrame, events: DataFrame, store_dir: str) -> None:
    """Overwrite the digest of each server whose latest collection so far is in this batch of runs.

    The latest run is stored separately from its digest, so a run with an empty digest still supersedes older runs.
    """
    store = Store(runs.sparkSession, store_dir)
    stored = store.read(LATEST_RUNS, within=runs.select("server_name"))
    latest = materialize(
        newest_runs(runs.select(*RUN).unionByName(stored)).join(
            runs, "collection_id", "left_semi"
        )
    )
    ids = latest.select("collection_id")
    in_range = F.col("collection_id").between(
        *ids.agg(F.min("collection_id"), F.max("collection_id")).first()
    )
    latest_events = lookup_join(
        events.filter(in_range), broadcast_if_small(ids), ["collection_id"], "left_semi"
    )
    digest = with_server_name(
        compute_shape_totals(latest_events, "fingerprint"), latest
    )
    store.commit(
        TableChange(LATEST_RUNS, latest),
        TableChange(LATEST_DIGEST, digest, cleared=latest),
    )


def republish_latest_digest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Publish collections in registration order, and return the latest digest for each server."""
    fleet = Fleet(spark, input_dir)
    output_dir = output_dir or new_scratch_path(spark, "latest-digest")
    for runs in split_into_batches(fleet.runs, F.col("collection_id"), batches):
        publish_latest(runs, fleet.events, output_dir)
    return read_table(spark, output_dir, LATEST_DIGEST)


def merge_delivery(events: DataFrame, runs: DataFrame, store_dir: str) -> None:
    """Aggregate a batch of events by event date and upsert it into the history, rewriting only affected rows.

    Merged event ids are committed together with the history, so the merge is idempotent for
    redelivered events and batches. Reads of both tables are pruned to the batch's date
    partitions.
    """
    store = Store(events.sparkSession, store_dir)
    day = F.col("ts").cast("date")
    merged_ids = store.read(MERGED_EVENTS, within=events.select(day.alias("event_day")))
    deduped = with_server_name(
        deduplicate_events(
            events, "query_id", "ts", "query_time_us", day.alias("event_day")
        ),
        runs,
    )
    new_events = stage(deduped.join(merged_ids, "event_id", "left_anti"))

    keys = list(DAILY_HISTORY.replaced_by)
    delta = new_events.groupBy(*keys).agg(
        *count_and_time_aggs(),
        F.max("query_time_us").alias("max_time_us"),
        *first_last_seen_aggs(),
    )
    merged = (
        delta.unionByName(store.read(DAILY_HISTORY, within=delta.select(*keys)))
        .groupBy(*keys)
        .agg(
            *merge_count_and_time_aggs(),
            F.expr("max(max_time_us) AS max_time_us"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    store.commit(
        TableChange(DAILY_HISTORY, merged), TableChange(MERGED_EVENTS, new_events)
    )


def merge_digest_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge events in delivery order, and return the daily history per server and query fingerprint."""
    fleet = Fleet(spark, input_dir)
    output_dir = output_dir or new_scratch_path(spark, "digest-history")
    for batch in split_into_batches(
        fleet.events, epoch_micros(F.col("shipped_at")), batches
    ):
        merge_delivery(batch, fleet.runs, output_dir)
    return read_table(spark, output_dir, DAILY_HISTORY)
