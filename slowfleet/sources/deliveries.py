"""Incremental sources: stream files from an inbox folder, or split an export into batches for replay."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slowfleet.sources.exports import FORMAT_OPTIONS
from slowfleet.sources.schemas import SCHEMAS

DEFAULT_MAX_BATCH_BYTES = 8 * 1024**3


def read_inbox(
    spark: SparkSession,
    table_name: str,
    folder: str,
    file_format: str = "parquet",
    max_batch_bytes: int = DEFAULT_MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream files as they arrive in a folder, oldest first, using the table's declared schema.

    Each micro-batch reads at most `max_batch_bytes`, or a single larger file. Files are not skipped by age.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    options = {
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
        **FORMAT_OPTIONS[file_format],
    }
    return spark.readStream.load(str(folder), file_format, schema, **options).select(
        *schema.names
    )


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into `num_batches` consecutive ranges of roughly equal size by a non-null integer `sort_key`."""
    percentiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(sort_key, percentiles, 1000)).first()[0]
        if percentiles
        else None
    )
    if not boundaries:
        return [df]
    range_filters = [
        (sort_key > low) & (sort_key <= high)
        for low, high in itertools.pairwise(boundaries)
    ]
    return [
        df.filter(condition)
        for condition in (
            sort_key <= boundaries[0],
            *range_filters,
            sort_key > boundaries[-1],
        )
    ]
