"""Helpers that prevent expensive expressions from being evaluated twice.

Predicate pushdown duplicates the expressions a filter references, and a plain `explode` of a
column adds an inferred filter for empty arrays. With chained regular expressions, this doubles
the cost of a scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown. The value is unchanged."""
    return F.explode(F.array(value))


def explode_non_null(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an expensive array column into `output_col`, dropping null elements."""
    return df.withColumn(output_col, F.explode_outer(array_col)).filter(
        F.col(output_col).isNotNull()
    )
