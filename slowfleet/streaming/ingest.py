"""Validate, deduplicate and anonymize statements as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowfleet.filesystem import mark_as_shared, default_private_dir, require_private
from slowfleet.operators.events import IS_VALID_SQL, deduplicate_events
from slowfleet.scaling.staging import new_scratch_path
from slowfleet.sources.exports import Exports
from slowfleet.streaming.runner import arriving, await_all, start

IS_LATE_SQL = "coalesce(shipped_at > ts + INTERVAL 1 HOUR, false) AS late"
REJECTION_REASON_SQL = """
    CASE WHEN parse_error IS NOT NULL THEN concat('shipper: ', parse_error)
         WHEN sql_text IS NULL THEN 'no statement'
         WHEN ts IS NULL THEN 'no start time'
         ELSE 'no usable query time' END AS reason"""
ROUTED_SCHEMA = (
    "event_id bigint, collection_id bigint, ts timestamp_ntz, query_time_us bigint, query_id string, "
    "fingerprint string, late boolean"
)
STATE_PARTITIONS_PER_WRITER = 8


def start_ingest(
    events: DataFrame, output_dir: str, private_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid events, without SQL text, to a date-partitioned table and invalid ones to a private quarantine.

    There is no watermark, so late events are never dropped and duplicates are detected however late they arrive.
    Both tables use Spark's file sink, which commits each micro-batch exactly once.
    """
    spark = events.sparkSession
    require_private(spark, private_dir, output_dir)
    mark_as_shared(spark, output_dir)
    metric_cols = ["query_time_us", "lock_time_us", "rows_sent", "rows_examined"]
    event_day = F.expr("CAST(ts AS date) AS event_day")
    accepted = deduplicate_events(
        events,
        "ts",
        "db",
        *metric_cols,
        "query_id",
        "fingerprint",
        F.expr(IS_LATE_SQL),
        event_day,
    )
    # Live micro-batches are skewed toward one day, so salt the key to spread each day across several writers.
    writers_per_day = max(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // STATE_PARTITIONS_PER_WRITER,
        1,
    )
    repartitioned = accepted.repartition(
        "event_day", F.pmod(F.xxhash64("event_id"), F.lit(writers_per_day))
    )

    invalid_events = events.filter(f"({IS_VALID_SQL}) IS NOT TRUE").dropDuplicates(
        ["event_id"]
    )
    quarantined = invalid_events.selectExpr("*", IS_LATE_SQL, REJECTION_REASON_SQL)
    sinks = {
        "accepted": repartitioned.writeStream.partitionBy("event_day").option(
            "path", str(output_dir)
        ),
        "quarantined": quarantined.writeStream.option(
            "path", f"{private_dir}/quarantine"
        ),
    }
    return [
        start(sink.format("parquet"), f"{private_dir}/_checkpoint/{route}", interval)
        for route, sink in sinks.items()
    ]


def read_routed_events(
    spark: SparkSession, output_dir: str, private_dir: str
) -> DataFrame:
    """Return the union of accepted and quarantined events, labeled by `route`."""
    accepted, quarantined = (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(str(folder))
        .withColumn("route", F.lit(route))
        for route, folder in (
            ("accepted", output_dir),
            ("quarantined", f"{private_dir}/quarantine"),
        )
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True).select(
        "event_id",
        "collection_id",
        "route",
        "ts",
        "query_time_us",
        "query_id",
        "fingerprint",
        "late",
    )


def stream_event_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    private_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the exported events as a stream and return them labeled as accepted or quarantined."""
    output_dir = output_dir or new_scratch_path(spark, "events")
    private_dir = private_dir or default_private_dir(output_dir)
    require_private(spark, private_dir, output_dir)
    with arriving(
        Exports(spark, input_dir), "slow_events", private_dir, interval
    ) as events:
        await_all(start_ingest(events, output_dir, private_dir, interval))
    return read_routed_events(spark, output_dir, private_dir)
