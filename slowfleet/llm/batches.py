"""Helpers for resizing Arrow batches to bound Python task memory and for viewing them as NumPy arrays."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.session import session_settings

SMALL_BATCH_BYTES = 4 * 1024 * 1024


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit the Arrow batch size within the context, since reused Python workers retain their peak memory."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": SMALL_BATCH_BYTES}
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def local_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its item: sizes (2, 3) give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value. Values must not be null."""
    return pc.binary_length(values).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, along with their offsets."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling less than `target_size` excluding its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Resize batches to roughly `target_size` without splitting a group. Input must be sorted by the numeric `key`."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        *complete_chunks, pending_chunk = chunk_slices(
            np.add.reduceat(size_fn(buffer), group_starts), target_size
        )
        for chunk in complete_chunks:
            yield buffer[group_starts[chunk.start] : group_starts[chunk.stop]]
        buffer = buffer[group_starts[pending_chunk.start] :]
    if buffer is not None:
        yield buffer


register_pickle_by_value(__name__)
