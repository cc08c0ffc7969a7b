import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from slowfleet.llm.popcount_join import MAX_CELL_POINTS, find_spanning_edges
from slowfleet.llm.queries import near_duplicates
from slowfleet.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes: list, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_of_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É\x0bé\x1cx\xa0y z \x00",
        "go " * 70_000 + "x",
    ]
    result = compute_fingerprints(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    assert [
        value % 2**64
        for _, value in collect_sorted_rows(result, "doc_id", "fingerprint")
    ] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "max_cell_points"),
    [(3, MAX_CELL_POINTS), (3, 20), (6, MAX_CELL_POINTS)],
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, max_distance, max_cell_points
):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    # These values have one set bit in every segment, so no grid can partition them into separate cells.
    values += [
        0x5555555555555555
        ^ sum(3 << 2 * axis for axis in rng.sample(range(12), rng.randint(1, 4)))
        for _ in range(40)
    ]
    values = sorted({value - 2**63 for value in values})

    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = find_spanning_edges(
        fingerprints_df, max_distance, max_cell_points
    ).collect()
    matching_pairs = [
        (a, b) for a in values for b in values if distance(a, b) <= max_distance
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, matching_pairs
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(1, 4000)
    expected_rows = [
        (2, long_text),
        (4, None),
        (6, generate_text(2, 50)),
        (6, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicate_rows = [
        (3, long_text + " more"),
        (None, long_text.upper().lower()),
        (5, " "),
        (6, generate_text(2, 50)),
        (None, generate_text(4, 50)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        expected_rows
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in rows}
    component_ids = find_connected_components(
        list(fingerprints),
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        collect_sorted_rows(near_duplicates(spark, str(data_dir / "sf0.01")))
        == expected
    )
