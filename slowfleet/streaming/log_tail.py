"""Tail raw slow logs, handling late, out-of-order and duplicate chunks.

Each log is stored as ranges of consecutive chunk numbers (stretches), each summarized by its leading
and trailing record fragments (edges) and its totals per database and query shape. A micro-batch
reparses only the stretches that received a chunk. Log totals are then computed from the stored
summaries, without rescanning earlier records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowfleet.filesystem import default_private_dir, require_private
from slowfleet.operators import slow_log
from slowfleet.operators.digest import count_and_time_aggs, merge_count_and_time_aggs
from slowfleet.operators.events import collections_fit_in_task, with_shape
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.store import TableChange, Store, Table, read_table
from slowfleet.sources.exports import Exports
from slowfleet.streaming.runner import arriving, start_store_sink

CHUNKS_PER_STRETCH = 64
# Target size when merging a stretch's small chunks for parsing. It may be exceeded by less than one chunk.
PIECE_BYTES = 4 * 1024 * 1024

STRETCH_KEYS = ("collection_id", "stretch_no")
CHUNKS = Table(
    "chunks",
    "collection_id bigint, stretch_no bigint, chunk_no bigint, log_text string",
)
STRETCH_EDGES = Table(
    "stretch_edges",
    "collection_id bigint, stretch_no bigint, chunk_no bigint, head string, tail string, starts_with_marker boolean, "
    "ends_in_marker boolean, ends_line boolean, inner_records int, inner_db string",
    replaced_by=STRETCH_KEYS,
)
STRETCH_TOTALS = Table(
    "stretch_totals",
    "collection_id bigint, stretch_no bigint, used_db string, valid boolean, query_id string, query_count bigint, "
    "total_time_us bigint, last_seen timestamp_ntz, place struct<chunk_no: bigint, section: int, index: int>",
    replaced_by=STRETCH_KEYS,
)
LOG_TOTALS = Table(
    "log_totals",
    "collection_id bigint, db string, query_id string, query_count bigint, total_time_us bigint, "
    "last_seen timestamp_ntz",
    replaced_by=("collection_id",),
)


def start_log_tail(
    chunks: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains totals per collection, database and query shape.

    The store also contains raw log text, so it must be private.
    """
    require_private(chunks.sparkSession, store_dir)
    store = Store(chunks.sparkSession, store_dir)

    def compute_changes(batch: DataFrame) -> list[TableChange]:
        new_chunks = materialize(
            batch.select("collection_id", _stretch_no(), "chunk_no", "log_text")
        )
        affected_keys = new_chunks.select(*STRETCH_KEYS).distinct()
        collection_ids = new_chunks.select("collection_id")
        edges, totals = _summarize_stretches(
            new_chunks.unionByName(store.read(CHUNKS, within=affected_keys))
        )

        def union_unchanged_rows(updates: DataFrame, table: Table) -> DataFrame:
            return updates.unionByName(
                store.read(table, within=collection_ids).join(
                    affected_keys, list(STRETCH_KEYS), "left_anti"
                )
            )

        log_totals = _compute_log_totals(
            union_unchanged_rows(edges, STRETCH_EDGES),
            union_unchanged_rows(totals, STRETCH_TOTALS),
        )
        return [
            TableChange(CHUNKS, new_chunks),
            TableChange(STRETCH_EDGES, edges),
            TableChange(STRETCH_TOTALS, totals, cleared=affected_keys),
            TableChange(LOG_TOTALS, log_totals, cleared=collection_ids),
        ]

    return start_store_sink(chunks, store, compute_changes, interval)


def stream_log_tail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the exported log chunks in arrival order and return totals per database and query shape."""
    output_dir = output_dir or new_scratch_path(spark, "log-tail")
    with arriving(
        Exports(spark, input_dir),
        "slow_log_chunks",
        default_private_dir(output_dir),
        interval,
    ) as chunks:
        start_log_tail(chunks, output_dir, interval).awaitTermination()
    return read_table(spark, output_dir, LOG_TOTALS)


def _stretch_no() -> Column:
    return F.expr(f"chunk_no DIV {CHUNKS_PER_STRETCH} AS stretch_no")


def _summarize_stretches(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and merge chunks within each stretch, and return their edges and inner record totals.

    Each aggregate takes the `place` of its last record. Within a merged chunk, aggregates with an
    unresolved database therefore sort first, and the one with the chunk's last database sorts last.
    """
    stretch_window = Window.partitionBy(*STRETCH_KEYS).orderBy("chunk_no")
    byte_offset = F.sum(F.octet_length("log_text")).over(
        stretch_window
    ) - F.octet_length("log_text")
    merged_chunks = materialize(
        chunks.withColumn("previous_no", F.lag("chunk_no").over(stretch_window))
        .filter("NOT previous_no <=> chunk_no")
        .withColumn("piece", F.floor(byte_offset / PIECE_BYTES))
        .groupBy(*STRETCH_KEYS, "piece")
        .agg(
            F.expr("min(chunk_no) AS chunk_no"),
            F.expr(
                "array_join(sort_array(collect_list((chunk_no, log_text))).log_text, '') AS log_text"
            ),
        )
    )
    edges, totals = slow_log.chunk_edges(merged_chunks), _aggregate_records(
        slow_log.inner_records(merged_chunks), F.col("chunk_no")
    )
    edges, totals = (
        materialize(df.select("*", _stretch_no())) for df in (edges, totals)
    )
    return edges, totals.drop("chunk_no")


def _aggregate_records(records: DataFrame, group_key: Column) -> DataFrame:
    return (
        with_shape(records)
        .groupBy("collection_id", group_key, "used_db", "valid", "query_id")
        .agg(
            *count_and_time_aggs(),
            F.max("ts").alias("last_seen"),
            F.max("place").alias("place"),
        )
    )


def _compute_log_totals(edges: DataFrame, stretch_totals: DataFrame) -> DataFrame:
    """Add records that span stretch boundaries, forward-fill the database, and aggregate each log."""
    edges = materialize(edges.drop("stretch_no"))
    boundary_texts = slow_log.seam_texts(edges, collections_fit_in_task(edges))
    boundary_totals = _aggregate_records(
        slow_log.parse_records(boundary_texts), F.col("place").alias("record")
    ).drop("record")
    return (
        slow_log.in_log_order(
            boundary_totals.unionByName(stretch_totals.drop("stretch_no"))
        )
        .filter("valid")
        .groupBy("collection_id", "db", "query_id")
        .agg(*merge_count_and_time_aggs(), F.max("last_seen").alias("last_seen"))
    )
