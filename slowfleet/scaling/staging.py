"""Helpers that persist intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.filesystem import remove_at_exit

SMALL_INPUT_BYTES_CONF = "spark.slowfleet.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 32 * 1024 * 1024

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="slowfleet-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to compute it once and truncate its lineage. Use for results that are read several times."""
    if df not in _materialized:
        get_checkpoint_dir(df.sparkSession)
        df = mark_materialized(df.checkpoint())
    return df


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as compressed Parquet, which allows column pruning. Use for results that grow with the input.

    The data is written to a new directory that is deleted when the application exits.
    """
    if df not in _materialized:
        spark = df.sparkSession
        staging_dir = new_scratch_path(spark, "staged")
        df.write.parquet(staging_dir, compression="zstd")
        remove_at_exit(spark, staging_dir)
        df = mark_materialized(spark.read.schema(df.schema).parquet(staging_dir))
    return df


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark `df` as being as cheap to reread as a stored table, so `materialize` and `stage` skip it."""
    _materialized.add(df)
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_text_partitions(
    materialized_df: DataFrame, text_col: str, bytes_per_task: int
) -> int:
    """Return the partition count that gives each task about `bytes_per_task` of text, with at least one per core.

    Spark sizes tasks by compressed shuffle size and cannot account for how much the rows expand downstream.
    """
    total_bytes = materialized_df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // bytes_per_task + 1,
    )


def repartition_if_small(df: DataFrame, *dedup_keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    A small file has too few row groups to use every core. A large input already has enough
    splits and is returned unchanged to avoid shuffling its raw text. Rows with equal `dedup_keys`
    are duplicates and would all hash to one partition, so they are deduplicated first. Callers
    must still handle duplicates, because large inputs are not deduplicated.
    """
    spark = df.sparkSession
    if df.isStreaming or estimate_size_bytes(df) > int(
        spark.conf.get(SMALL_INPUT_BYTES_CONF, str(DEFAULT_SMALL_INPUT_BYTES))
    ):
        return df
    deduped_df = df.dropDuplicates(list(dedup_keys)) if dedup_keys else df
    return deduped_df.repartition(spark.sparkContext.defaultParallelism, *dedup_keys)
