"""Import slow log files as events, so every query on `slow_events` also works on raw logs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.filesystem import require_private
from slowfleet.operators.slow_log import (
    CLIENT,
    MEASURES,
    in_log_order,
    parse_records,
    with_client,
)
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.running import with_running_aggregates, sum_before
from slowfleet.scaling.staging import stage
from slowfleet.sinks.store import TableChange, Store
from slowfleet.sources.exports import IMPORTED_TABLES
from slowfleet.sources.folders import use_log_task_settings, read_log_folders

EVENTS = IMPORTED_TABLES["slow_events"]
RECORD_KEY = list(EVENTS.replaced_by)
CONTENT_COLUMNS = ["ts", "db", *CLIENT, *MEASURES, "sql_text", "parse_error"]


def import_log_folder(spark: SparkSession, log_dir: str, output_dir: str) -> DataFrame:
    """Bring the event table in `output_dir` up to date with the log files in `log_dir/collection_id=<n>/`.

    `output_dir` then serves as a folder of exports, and may be the one that holds the others. Logs
    may grow between imports, rotated files staying in their folder. Only new records and those that
    have grown are written. Their ids are negative, so that they can't collide with shipped events.
    """
    require_private(spark, output_dir)
    store = Store(spark, output_dir)
    with use_log_task_settings(spark):
        parsed = stage(
            with_client(parse_records(read_log_folders(spark, log_dir))).drop("text")
        )
    checksum = F.xxhash64(F.to_json(F.struct(*CONTENT_COLUMNS)))
    stored = store.read(EVENTS, within=parsed.select("collection_id"))
    upserts = stage(
        in_log_order(parsed)
        .join(
            stored.select(
                *RECORD_KEY, "event_id", "shipped_at", checksum.alias("stored_checksum")
            ),
            RECORD_KEY,
            "left",
        )
        .filter(~checksum.eqNullSafe(F.col("stored_checksum")))
        .select(*RECORD_KEY, "event_id", "shipped_at", *CONTENT_COLUMNS)
    )
    if not upserts.isEmpty():
        min_id = store.read(EVENTS).agg(F.min("event_id")).first()[0] or 0
        now = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
        events = _assign_event_ids(upserts, min_id).withColumn(
            "shipped_at", F.coalesce("shipped_at", now)
        )
        store.commit(TableChange(EVENTS, events))
    return store.read(EVENTS).select(*RECORD_KEY, "event_id", *CONTENT_COLUMNS)


def _assign_event_ids(records: DataFrame, min_id: int) -> DataFrame:
    """Assign each log's new records the next unused id range below `min_id`. Assumes they are consecutive."""
    ranges = (
        records.filter("event_id IS NULL")
        .groupBy(F.lit("fleet").alias("scope"), "collection_id")
        .agg(F.min("record_no").alias("first_new"), F.count("*").alias("new_records"))
    )
    offsets = with_running_aggregates(
        ranges,
        ["scope"],
        ["collection_id"],
        {"before": sum_before(F.col("new_records"))},
    )
    new_id = min_id - 1 - F.col("before") - (F.col("record_no") - F.col("first_new"))
    return lookup_join(records, offsets, ["collection_id"], "left").withColumn(
        "event_id", F.coalesce("event_id", new_id)
    )
