"""Helpers for starting streaming queries and reading exported tables as streams."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slowfleet.filesystem import (
    create_marker,
    exists,
    commit_path,
    qualify_path,
    read_marker,
    require_private,
    get_size_and_mtime,
)
from slowfleet.functions.times import epoch_micros
from slowfleet.scaling.staging import repartition_if_small
from slowfleet.session import ROCKSDB_STATE_SETTINGS, session_settings
from slowfleet.sinks.store import TableChange, Store
from slowfleet.sources.deliveries import (
    DEFAULT_MAX_BATCH_BYTES,
    split_into_batches,
    read_inbox,
)
from slowfleet.sources.exports import Exports

MAX_BATCH_BYTES_CONF = "spark.slowfleet.maxBatchBytes"
STATE_PARTITIONS_CONF = "spark.slowfleet.statePartitions"

DELIVERIES_PER_EXPORT = 3
# Cap each catch-up batch at this fraction of the backlog, so an interrupted job never loses all its progress.
MAX_BACKLOG_FRACTION = 0.4
POLL_SECONDS = 5
# Arrival time column for each table. Plan files have no timestamp and are split by a hash of the file name.
ARRIVAL_TIME_COLUMNS = {
    "slow_events": "shipped_at",
    "slow_log_chunks": "shipped_at",
    "server_variables": "fetched_at",
}


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, such as "1 minute", or without one, runs until it has caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def start_store_sink(
    stream: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame], list[TableChange]],
    interval: str | None,
    lock: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Commit `compute_changes(batch)` to the store exactly once per batch, even if a restart replays the batch.

    A job that also writes to the store between batches passes the `lock` that guards those writes.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive execution for stateful streams, but processing a batch needs its skew handling.
        with lock, session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            if store.has_committed(batch_id):
                # The batch must still be computed, or Spark would not save its operators' state.
                batch.write.format("noop").mode("append").save()
            else:
                store.commit(*compute_changes(batch), batch_id=batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(writer, f"{store.folder}/_checkpoint", interval)


@contextmanager
def arriving(
    exports: Exports, table: str, private_dir: str, interval: str | None
) -> Iterator[DataFrame]:
    """Yield all rows of an exported table, unchanged, as a stream for the job that owns `private_dir`.

    A directory is streamed in place, whatever its format, partitioning and number of files. An
    export that cannot be streamed directly, such as a single file, is staged as batches in `private_dir`,
    once per export version. A query's number of state partitions is fixed when it first starts;
    inside the block it comes from `STATE_PARTITIONS_CONF` and defaults to the number of cores.
    """
    spark = exports.spark
    inbox = exports.inbox(table)
    if interval and not inbox:
        raise ValueError(
            f"To be followed at an interval, {table} must be exported as one folder of data files"
        )
    folder, file_format = inbox or (f"{private_dir}/inbox", "parquet")
    _ensure_same_source(spark, f"{private_dir}/_source", folder)
    if not inbox:
        _write_to_inbox(exports, table, folder)

    max_batch_bytes = int(
        spark.conf.get(MAX_BATCH_BYTES_CONF, str(DEFAULT_MAX_BATCH_BYTES))
    )
    if not interval:
        max_batch_bytes = min(
            max_batch_bytes,
            int(get_size_and_mtime(spark, folder)[0] * MAX_BACKLOG_FRACTION) + 1,
        )
    state_partitions = spark.conf.get(
        STATE_PARTITIONS_CONF, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": state_partitions, **ROCKSDB_STATE_SETTINGS},
    ):
        yield read_inbox(spark, table, folder, file_format, max_batch_bytes)


def _ensure_same_source(spark: SparkSession, marker_path: str, folder: str) -> None:
    source = qualify_path(spark, folder)
    if not exists(spark, marker_path):
        create_marker(spark, marker_path, source)
    elif (original_source := read_marker(spark, marker_path)) != source:
        raise ValueError(
            f"This job has been following {original_source}; to follow {source}, give it a new output folder"
        )


def _write_to_inbox(exports: Exports, table: str, inbox_dir: str) -> None:
    """Stage the table's rows in arrival order, unless this export version is already staged."""
    spark, df = exports.spark, exports.table(table)
    version_dir = f"{inbox_dir}/version={exports.version(table)}"
    if exists(spark, version_dir):
        return
    require_private(spark, inbox_dir)
    temp_dir = f"{inbox_dir}/_{uuid.uuid4().hex}"
    arrival_order = (
        epoch_micros(F.col(ARRIVAL_TIME_COLUMNS[table]))
        if table in ARRIVAL_TIME_COLUMNS
        else F.hash("file_name")
    )
    for batch in split_into_batches(df, arrival_order, DELIVERIES_PER_EXPORT):
        repartition_if_small(batch).write.mode("append").parquet(temp_dir)
    commit_path(spark, temp_dir, version_dir)
