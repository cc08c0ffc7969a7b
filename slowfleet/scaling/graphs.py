"""Connected components and shortest path lengths, with an iteration count logarithmic in the graph size."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.scaling.groups import get_max_group_rows
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.staging import materialize


def compute_shortest_path_lengths(
    edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return every reachable pair with its minimum `depth`, given directed edges (*group_keys, source, target).

    Uses path doubling: a shortest path longer than d starts with a shortest path of exactly length d,
    so each iteration extends only those paths, by all known paths. Self-pairs are excluded.
    """
    pair_keys = [*group_keys, "source", "target"]
    paths = materialize(
        edges.select(*pair_keys)
        .filter("source != target")
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    frontier_depth = 1
    while not (frontier := paths.filter(f"depth = {frontier_depth}")).isEmpty():
        extended_paths = lookup_join(
            frontier.selectExpr(*group_keys, "source", "target AS via"),
            paths.selectExpr(
                *group_keys,
                "source AS via",
                "target",
                f"depth + {frontier_depth} AS depth",
            ),
            [*group_keys, "via"],
        )
        candidate_paths = paths.unionByName(
            extended_paths.drop("via").filter("source != target")
        )
        paths = materialize(
            candidate_paths.groupBy(*pair_keys).agg(F.min("depth").alias("depth"))
        )
        frontier_depth *= 2
    return paths


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return (node, component) for every node in the undirected edges (a, b). Node IDs are strings or numbers.

    Tasks contract bounded slices of the sorted edge list, so nodes with a common name prefix,
    such as the tables of one collection, are mostly resolved in a single pass. When a node gets
    different roots in different slices, those roots are linked in a much smaller graph, which is
    solved recursively until it fits in one slice. `component` is an arbitrary member of the component.
    """
    edges = materialize(edges)
    slice_edges = get_max_group_rows(edges.sparkSession)
    if edges.count() <= slice_edges:
        return _compute_roots(edges.coalesce(1), slice_edges, seed).withColumnRenamed(
            "root", "component"
        )
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).distinct()
    roots = _compute_roots(
        symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions("a", "b"),
        slice_edges,
        seed,
    )
    labels = roots.groupBy("node").agg(F.min("root").alias("component"))
    root_edges = materialize(
        lookup_join(roots, labels, ["node"])
        .filter("root != component")
        .selectExpr("root AS a", "component AS b")
    )
    if root_edges.isEmpty():
        return labels
    merged_labels = connected_components(root_edges, seed + 1).selectExpr(
        "node AS component", "component AS merged"
    )
    relabelled_df = lookup_join(labels, merged_labels, ["component"], "left")
    return materialize(
        relabelled_df.selectExpr("node", "coalesce(merged, component) AS component")
    )


def union_edges(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges (a, b) to a union-find forest in which each node points to the smallest node in its component."""
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _compute_roots(edges: DataFrame, slice_edges: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    prioritized_edges = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({seed}, a) AS a_priority",
        f"xxhash64({seed}, b) AS b_priority",
    )
    contract_func = partial(_contract_slices, slice_edges=slice_edges)
    return materialize(
        prioritized_edges.mapInArrow(
            contract_func, f"node {node_type}, root {node_type}"
        )
    )


def _contract_slices(
    batches: Iterator[pa.RecordBatch], slice_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows >= slice_edges:
            yield _compute_local_roots(buffer.slice(0, slice_edges))
            buffer = buffer.slice(slice_edges)
    if buffer is not None and buffer.num_rows:
        yield _compute_local_roots(buffer)


def _compute_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the node with the lowest priority value in its component within this slice."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    parent = union_edges(
        np.arange(len(nodes)), *np.split(np.argsort(priority_order)[codes], 2)
    )
    return pa.record_batch([nodes, nodes.take(parent)], names=["node", "root"])


register_pickle_by_value(__name__)
