import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from slowfleet.llm import suffix_array as suffixes
from slowfleet.llm.queries import repeated_substrings
from slowfleet.llm.substring_dedup import (
    SKEW_THRESHOLD_BYTES,
    remove_repeated_substrings,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, removed spans, kept bytes) for each row by counting every window of `length` bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                doc_id,
                tuple(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("large_bucket", [1, 10**9], ids=["by bucket", "by suffix"])
def test_suffix_array_and_lcp_match_brute_force(monkeypatch, large_bucket):
    monkeypatch.setattr(suffixes, "LARGE_BUCKET", large_bucket)
    monkeypatch.setattr(suffixes, "SYMBOLS_PER_COMPARISON", 16)
    rng = random.Random(2)
    fibonacci_words = [[1], [1, 2]]
    while len(fibonacci_words[-1]) < 300:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    random_sequences = [
        [rng.randint(1, alphabet_size) for _ in range(rng.randrange(150))]
        for alphabet_size in (2, 3, 250)
        for _ in range(30)
    ]
    for symbols in [
        [],
        [1] * 50,
        [2, 1] * 40,
        [3, 2, 1],
        *fibonacci_words,
        *random_sequences,
    ]:
        text = [*symbols, 0]
        suffix_order = suffixes.build_suffix_array(np.array(text, np.int16))
        assert suffix_order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        predecessors, lcp = suffixes.compute_permuted_lcp(np.array(text), suffix_order)
        assert predecessors[suffix_order[1:]].tolist() == suffix_order[:-1].tolist()
        assert lcp[:-1].tolist() == [
            len(os.path.commonprefix([text[i:], text[predecessors[i] :]]))
            for i in range(len(symbols))
        ]


def test_length_boundaries_and_edge_case_rows(spark):
    at_threshold, below_threshold = (
        generate_text(seed, 80).encode("ascii", "ignore").decode()[:size]
        for seed, size in [(1, 200), (2, 199)]
    )
    repeated_text = generate_text(3, 40)
    rows = [
        *[
            (1, f"<{at_threshold}>"),
            (2, f"é{at_threshold}"),
            (3, f"[{below_threshold}]"),
            (4, f"({below_threshold})"),
        ],
        *[
            (5, f"{repeated_text}#{repeated_text}"),
            (6, "a" * 200),
            (7, "b" * 201),
            (8, "xyz" * 68),
            (9, None),
            (10, ""),
        ],
        *[
            (11, generate_text(4, 50)),
            (11, generate_text(4, 50)),
            (11, generate_text(5, 50)),
            (None, f"ĩ{at_threshold}"),
            (None, generate_text(6, 50)),
        ],
        *[
            (12, at_threshold[:100]),
            (13, at_threshold[100:]),
            (14, "c" * 300_000),
            (15, generate_text(7, 30_000) + repeated_text),
        ],
    ]
    result = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(
        result, "doc_id", "removed_spans", "kept_bytes"
    ) == brute_force_substring_dedup(rows, 200)
    # The removed span includes the trailing UTF-8 byte that "é" shares with "ĩ".
    assert collect_sorted_rows(
        result.filter("doc_id IN (1, 2)"), "kept_bytes", "kept_text"
    ) == [(b"<>", "<>"), (b"\xc3", "")]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    "crowded_bytes", [SKEW_THRESHOLD_BYTES, 100], ids=["roomy homes", "crowded anchors"]
)
def test_matches_brute_force_on_overlapping_duplicates(spark, crowded_bytes):
    rng = random.Random(3)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(25)
    ] + ["ab" * 30, "a" * 50]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(8))))
        for doc_id in range(60)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), min_bytes=36, crowded_bytes=crowded_bytes
    )
    assert collect_sorted_rows(
        result, "doc_id", "removed_spans", "kept_bytes"
    ) == brute_force_substring_dedup(rows, 36)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = []
    for doc_id, spans, kept_bytes in brute_force_substring_dedup(
        list(zip(table["doc_id"], table["text"])), 200
    ):
        n_removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed_bytes,
                n_removed_bytes,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        collect_sorted_rows(repeated_substrings(spark, str(data_dir / "sf0.001")))
        == expected
    )
