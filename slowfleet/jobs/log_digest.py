"""Build and publish an anonymized JSON digest of each collection's slow logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.filesystem import remove_at_exit
from slowfleet.functions.log_records import MARKER_IN_BANNER
from slowfleet.operators.digest import build_anonymous_digest
from slowfleet.operators.events import (
    SHAPE_KEYS,
    StagedStatements,
    stage_by_shape,
    get_valid_events,
    with_shape,
)
from slowfleet.operators.slow_log import MEASURES, parse_records, record_texts
from slowfleet.plans.inputs import Fleet
from slowfleet.scaling.staging import materialize, new_scratch_path, stage
from slowfleet.sinks.package_files import render_digest_file
from slowfleet.sinks.publication import Publication
from slowfleet.sinks.store import TableChange, Store, Table
from slowfleet.sinks.text_files import to_file_records, write_text_files
from slowfleet.sources.folders import (
    list_collections,
    use_log_task_settings,
    read_log_folders,
)
from slowfleet.sources.packages import read_digests

LOG_FILE = "slow.log"
BROKEN_RECORDS = Table(
    "broken_records",
    "collection_id bigint, file_path string, parse_error string, text string",
    ("collection_id",),
)
LOG_SUMMARY = Table(
    "log_summary",
    "collection_id bigint, status string, valid_records bigint, broken_records bigint",
    ("collection_id",),
)


class BrokenLogError(ValueError):
    """Raised in strict mode when a log contains a malformed record."""


def digest_log_folder(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    private_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Digest the log files in `log_dir/collection_id=<n>/`, publish the digests and return what they hold.

    Broken records hold raw values and are stored in `private_dir` with their reason. With `strict`,
    one of them fails the job before anything is published. The table `log_summary` there marks the
    logs that gave no queries, and their earlier digests are withdrawn.
    """
    publication = Publication(
        spark, output_dir or new_scratch_path(spark, "digests"), private_dir
    )
    collections = materialize(list_collections(spark, log_dir))
    records = with_shape(read_records(spark, log_dir))
    with use_log_task_settings(spark):
        records, shapes = stage_by_shape(
            records, ["place", "ts", *MEASURES, "valid", "parse_error", "text"]
        )
    quarantine_broken_records(records, collections, publication.store)
    if strict and (
        sample_error := records.filter("NOT valid")
        .select("place.file_path", "parse_error")
        .first()
    ):
        raise BrokenLogError(
            f"{': '.join(sample_error)}; all broken records are in {publication.private_dir}"
        )

    counts = records.groupBy("collection_id").agg(
        F.expr("count_if(valid) AS valid_records"),
        F.expr("count_if(NOT valid) AS broken_records"),
    )
    summary = collections.join(counts, "collection_id", "left").fillna(0)
    summary = summary.withColumn(
        "status", F.expr("if(valid_records > 0, 'ok', 'no_queries')")
    )
    digest = build_anonymous_digest(
        StagedStatements(
            records.filter("valid").select(*SHAPE_KEYS, "ts", *MEASURES), shapes
        )
    )
    publication.publish(
        render_digest_file(materialize(digest)),
        collections,
        TableChange(LOG_SUMMARY, summary),
    )
    return read_digests(publication)


def read_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """Parse the log files in `log_dir/collection_id=<n>/`. Only the broken records keep their `text`."""
    return parse_records(read_log_folders(spark, log_dir)).withColumn(
        "text", F.expr("if(valid, NULL, text)")
    )


def stage_records(spark: SparkSession, log_dir: str) -> DataFrame:
    """Stage the output of `read_records` for jobs that read it more than once."""
    with use_log_task_settings(spark):
        return stage(read_records(spark, log_dir))


def quarantine_broken_records(
    records: DataFrame, collections: DataFrame, private_store: Store
) -> None:
    """Overwrite the quarantined records of `collections` with the malformed rows in `records`."""
    malformed = records.filter("NOT valid").select(
        "collection_id", "place.file_path", "parse_error", "text"
    )
    private_store.commit(TableChange(BROKEN_RECORDS, malformed, cleared=collections))


def restore_log_files(chunks: DataFrame, log_dir: str) -> None:
    """Reassemble shipped chunks into one log per collection, rotating large logs at record boundaries.

    The reader splits files on every record marker, so markers that a restart embedded in a banner are removed.
    """
    texts, fits = record_texts(chunks)
    empty_logs = (
        chunks.filter("log_text = ''")
        .selectExpr("collection_id", "log_text AS text")
        .distinct()
    )
    texts = texts.unionByName(empty_logs, allowMissingColumns=True)
    records = to_file_records(
        texts,
        LOG_FILE,
        F.regexp_replace("text", MARKER_IN_BANNER, "\n"),
        F.col("place"),
    )
    write_text_files(records if fits else stage(records), log_dir, fits).count()


def restore_logs_to_scratch(fleet: Fleet) -> str:
    """Restore the fleet's shipped logs to a new scratch directory that is deleted on exit, and return its path."""
    log_dir = new_scratch_path(fleet.spark, "slow-logs")
    restore_log_files(fleet.table("slow_log_chunks"), log_dir)
    remove_at_exit(fleet.spark, log_dir)
    return log_dir


def digest_slow_log_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    private_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Restore the shipped raw logs as files, then publish and return their digests using `digest_log_folder`."""
    return digest_log_folder(
        spark,
        restore_logs_to_scratch(Fleet(spark, input_dir)),
        output_dir,
        private_dir,
        strict,
    )


def write_digest_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish anonymized digests for servers that ship their logs as event rows, and return the file contents."""
    events = Fleet(spark, input_dir).events
    digest = build_anonymous_digest(
        stage_by_shape(get_valid_events(events), ["event_id", "ts", *MEASURES])
    )
    publication = Publication(spark, output_dir or new_scratch_path(spark, "digests"))
    publication.publish(render_digest_file(materialize(digest)), events)
    return read_digests(publication)
