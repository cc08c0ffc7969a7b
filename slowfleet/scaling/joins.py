"""A lookup join that tolerates skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup_df` to `df` on `keys` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain equi-join to an
    aggregate over the same keys violates this and leaves the hot key in one task. Null-safe equality
    gives the join its own partitioning, so the skew join optimization always applies. Spark still
    broadcasts `lookup_df` when its size is under the session's broadcast threshold.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
