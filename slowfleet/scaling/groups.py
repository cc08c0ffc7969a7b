"""Group size checks that prevent oversized groups from being processed in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import materialize

MAX_GROUP_ROWS_CONF = "spark.slowfleet.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


class GroupsBySize(NamedTuple):
    """Rows split into `small` groups that fit in one task and `large` groups that do not (None if there are none)."""

    small: DataFrame
    large: DataFrame | None


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or hold in memory."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def groups_fit_in_task(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> bool:
    """Return whether every group is within the row limit. Reads only the key columns and shuffles only counts.

    `weight` is the number of rows that each input row represents.
    """
    return _find_skewed_keys(df, keys, weight).isEmpty()


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> GroupsBySize:
    """Split groups that exceed the row limit from the rest. `df` is read several times, so materialize it first."""
    skewed_keys = materialize(_find_skewed_keys(df, keys, weight))
    if skewed_keys.isEmpty():
        return GroupsBySize(df, None)
    skewed_keys = broadcast_if_small(skewed_keys)
    return GroupsBySize(
        lookup_join(df, skewed_keys, keys, "left_anti"),
        lookup_join(df, skewed_keys, keys, "left_semi"),
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the limit; otherwise leave it to be shuffled."""
    size_bytes = materialized_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return (
        F.broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    group_sizes = df.groupBy(*keys).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_size")
    )
    return group_sizes.filter(f"_size > {get_max_group_rows(df.sparkSession)}").drop(
        "_size"
    )
