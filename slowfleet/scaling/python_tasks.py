"""Helpers for applying Python functions to rows or sorted groups, using Arrow for data transfer."""

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 2048
OUTPUT_BATCH_BYTES = 1024 * 1024

GroupFunction = Callable[[tuple, Iterator[tuple]], Iterable[tuple]]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def flat_map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: GroupFunction,
    schema: str,
) -> DataFrame:
    """Call `func(key, rows)` for each group, where `rows` yields tuples of the non-key columns in sort order.

    Unlike `applyInPandas`, this never holds a whole group in memory, and thousands of small groups
    share one Arrow batch. Callers must choose keys that bound the work per group.
    """
    num_keys = len(keys)

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(records, key=lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group))

    value_cols = [column for column in df.columns if column not in keys]
    sorted_df = (
        df.select(*keys, *value_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return _map_records(sorted_df, process_groups, schema)


def flat_map_paths(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func(*row)` for each row that refers to a file or directory.

    These rows are small but slow to process, so they are repartitioned across all cores.
    """

    def process_paths(records: Iterator[tuple]) -> Iterator[tuple]:
        for record in records:
            yield from func(*record)

    return _map_records(
        df.repartition(df.sparkSession.sparkContext.defaultParallelism),
        process_paths,
        schema,
    )


def _map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for row in zip(*map(_column_to_list, batch.columns))
        )
        while output_rows := list(_take_batch(results)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, in bulk via NumPy when lossless. NumPy casts integers with nulls to floats."""
    is_primitive = (
        pa.types.is_integer(column.type)
        or pa.types.is_boolean(column.type)
        or pa.types.is_float64(column.type)
    )
    if pa.types.is_string(column.type) or (is_primitive and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _take_batch(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield rows until the batch reaches its row or byte limit. Assumes only the last field of a row can be large."""
    batch_bytes = 0
    for row in itertools.islice(rows, OUTPUT_BATCH_ROWS):
        yield row
        batch_bytes += sys.getsizeof(row[-1])
        if batch_bytes >= OUTPUT_BATCH_BYTES:
            return


register_pickle_by_value(__name__)
