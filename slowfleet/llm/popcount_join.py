"""Hamming distance similarity join on 64-bit fingerprints, using a segment-popcount embedding.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its two-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points
is a lower bound on their Hamming distance. Wider segments would also work in theory, but their
popcounts concentrate around the mean, which puts most of the corpus in a few skewed cells.

Points within Manhattan distance d differ on at most d axes. If the axes are split across d + 1
grids, such points share a cell in at least one grid. Oversized cells are split recursively on their
unused axes. Within a cell, a range join on the coordinate sum generates candidate pairs, which are
filtered by Manhattan distance and then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.batches import rebatch_by_group
from slowfleet.scaling.graphs import union_edges
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.staging import stage

AXES = 32
LOW_BITS = 0x5555555555555555
MAX_CELL_POINTS = 4096
MAX_GRIDS = 1024
POINTS_PER_STEP = 1 << 14


def popcount_embedding(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so Manhattan distance is the popcount of an XOR."""
    low = fingerprint.bitwiseAND(LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within `max_distance`.

    The input must be materialized and contain distinct `fingerprint` values. Each task reduces its
    pairs to a spanning forest, so a dense cluster produces a few edges per member instead of one
    per pair. `max_cell_points` limits the work per task and does not affect the result.
    """
    if not 0 <= max_distance < AXES:
        raise ValueError(f"max_distance must be from 0 to {AXES - 1}")
    points = fingerprints.select(
        "fingerprint", popcount_embedding(F.col("fingerprint")).alias("point")
    )
    cells = reduce(
        DataFrame.unionByName,
        _partition_into_cells(points, max_distance + 1, max_cell_points),
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell", F.bit_count("point"))
        .mapInArrow(
            partial(_link_cells, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _partition_into_cells(
    points: DataFrame, fan_out: int, max_cell_points: int
) -> Iterator[DataFrame]:
    """Yield (cell, fingerprint, point) DataFrames in which every close pair shares a cell of bounded size."""
    columns = ["cell", *points.columns]
    pending = points.withColumn("grid", F.lit(0))
    for masks in _grid_masks(fan_out):
        assigned = (
            pending.withColumn(
                "branch", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1)))
            )
            .withColumn("grid", F.col("grid") * fan_out + F.col("branch"))
            .withColumn(
                "coordinates", F.expr(f"point & array({', '.join(masks)})[grid]")
            )
            .withColumn("cell", F.xxhash64(F.lit(len(masks)), "grid", "coordinates"))
            .select(*columns, "grid")
        )
        oversized_cells = stage(
            assigned.groupBy("cell").count().filter(F.col("count") > max_cell_points)
        )
        if not oversized_cells.count():
            yield assigned.select(*columns)
            return
        with_counts = stage(lookup_join(assigned, oversized_cells, ["cell"], "left"))
        yield with_counts.filter("count IS NULL").select(*columns)
        pending = with_counts.filter("count IS NOT NULL")

    # Hash-partition any remaining oversized cells into blocks, and create one cell per pair of blocks.
    num_blocks = F.ceil(F.col("count") / max_cell_points)
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    block_pairs = pending.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    cell = F.xxhash64("cell", F.least(block_id, "other"), F.greatest(block_id, "other"))
    yield block_pairs.withColumn("cell", cell).select(*columns)


def _grid_masks(fan_out: int) -> Iterator[list[str]]:
    """For each split level, yield the bitmasks that select each grid's axes, as SQL literals."""
    unused_axes = [list(range(AXES))]
    while (
        len(unused_axes) * fan_out <= MAX_GRIDS
        and min(map(len, unused_axes)) >= fan_out
    ):
        unused_axes = [
            [axis for i, axis in enumerate(axes) if i % fan_out != branch]
            for axes in unused_axes
            for branch in range(fan_out)
        ]
        masks = ~np.array(
            [sum(0b11 << 2 * axis for axis in axes) for axes in unused_axes], np.uint64
        )
        yield [f"{mask}L" for mask in masks.view(np.int64)]


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_group(
        batches, "cell", lambda batch: np.ones(len(batch), np.int64), POINTS_PER_STEP
    ):
        nodes, node_indices = np.unique(
            cells["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in _find_close_pairs(cells, max_distance):
            roots = union_edges(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch([nodes[non_roots], nodes[roots[non_roots]]], ["a", "b"])


def _find_close_pairs(
    cells: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of same-cell pairs within `max_distance`. Rows must be sorted by cell and coordinate sum."""
    cell, point, fingerprint = (
        cells[name].to_numpy().view(np.uint64)
        for name in ("cell", "point", "fingerprint")
    )
    # Offset each cell's keys far enough that a search range never crosses a cell boundary.
    range_key = np.cumsum(
        np.concatenate([[False], cell[1:] != cell[:-1]])
    ) * 4 * AXES + np.bitwise_count(point)
    range_end = np.searchsorted(range_key, range_key + max_distance, side="right")
    left, offset = np.arange(len(cell)), 1
    while len(left := left[left + offset < range_end[left]]):
        candidates = left[
            np.bitwise_count(point[left] ^ point[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprint[candidates] ^ fingerprint[candidates + offset])
            <= max_distance
        ]
        yield matches, matches + offset
        offset += 1


register_pickle_by_value(__name__)
