"""Ordered window functions (row numbers, running sums, forward fill) over groups of any size.

A plain window sorts each group in a single task. Groups that are too large for that are
range-partitioned into balanced blocks instead. Each block is aggregated independently and then
merged with the aggregates of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slowfleet.scaling.groups import split_by_group_size
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import materialize

Order = Sequence[str | Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows in a group, excluding the current row."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    block_total: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum of `value` over preceding rows, or 0 for the first row."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0)),
        block_total=F.sum,
        merge=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum non-null `value` over preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.min(column).over(window),
        block_total=F.min,
        merge=F.least,
    )


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null `value` over preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(window),
        block_total=lambda column: F.max_by(
            column, F.when(column.isNotNull(), F.col("_position"))
        ),
        merge=F.coalesce,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *passes: Mapping[str, RunningAggregate],
    fits: bool = False,
) -> DataFrame:
    """Add one column per running aggregate. Each pass may reference columns added by earlier passes.

    Set `fits` if a check on a cheaper table has shown that every group fits in one task; the result
    is then a lazily evaluated window. Otherwise `df` is materialized and its group sizes are checked first.
    """
    small_df, large_df = (
        (df, None) if fits else split_by_group_size(materialize(df), keys)
    )
    window = _preceding_rows_window(keys, order_by)
    for aggregates in passes:
        small_df = small_df.withColumns(
            {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
        )
    if large_df is None:
        return small_df

    # Range boundaries are sampled, so checkpoint the blocks to keep them consistent across both reads.
    large_df = materialize(
        large_df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    for aggregates in passes:
        large_df = _aggregate_in_blocks(large_df, keys, aggregates)
    return small_df.unionByName(large_df.drop("_block", "_position"))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    dtype: str = "int",
    fits: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_running_aggregates(
        df, keys, order_by, {output_col: sum_before(F.lit(1))}, fits=fits
    )
    return counted_df.withColumn(
        output_col, F.expr(f"CAST(`{output_col}` + 1 AS {dtype})")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_in_blocks(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    block_keys = [*keys, "_block"]
    prefix_window = _preceding_rows_window(keys, ["_block"])
    prefix_totals = (
        df.groupBy(*block_keys)
        .agg(
            *[
                agg.block_total(agg.value).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        .select(
            *block_keys,
            F.count("*").over(prefix_window).alias("_blocks_before"),
            *[
                agg.over(F.col(name), prefix_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ],
        )
        .filter("_blocks_before > 0")
    )
    local_window = _preceding_rows_window(block_keys, ["_position"])
    partial_df = df.withColumns(
        {name: agg.over(agg.value, local_window) for name, agg in aggregates.items()}
    )
    # Only a block's first group can continue from an earlier block, so at most one row per partition is broadcast.
    return (
        lookup_join(partial_df, F.broadcast(prefix_totals), block_keys, "left")
        .withColumns(
            {
                name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .select(*partial_df.columns)
    )
