import random

from slowfleet.llm.line_dedup import remove_repeated_lines
from slowfleet.llm.queries import repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    sort_rows,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = "\n".join(lines[start : start + 3])
            if window in seen and window.strip():
                removed |= {start, start + 1, start + 2}
            seen.add(window)
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return results


def test_matches_brute_force_on_overlapping_duplicates(spark):
    rng = random.Random(1)
    lines = ["", " ", "a", "b", "c", "é", "long line", "A"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    result = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed_lines"
    ) == brute_force_line_dedup(rows)


def test_edge_case_rows(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "x\na\nb\nc\na\nb\nc\ny"),
        (2, None),
        (3, ""),
        (4, "a\nb"),
        (6, "z\n" * 100_000),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows + [(5, "p\nq\nr")] * 2))
    )
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "removed_spans"
    ) == sort_rows(
        [
            *[
                (None, "a\nb\nc", 3, ()),
                (1, "x\ny", 8, ((1, 7),)),
                (2, None, 0, ()),
                (3, "", 0, ()),
                (4, "a\nb", 2, ()),
            ],
            *[
                (5, "p\nq\nr", 3, ()),
                (5, "p\nq\nr", 3, ()),
                (6, "z\n", 100_001, ((1, 100_000),)),
            ],
        ]
    )
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result = repeated_lines(spark, str(data_dir / "sf0.01"))
    assert collect_sorted_rows(result) == run_reference_sql(
        "repeated_lines", data_dir / "sf0.01"
    )
    assert_native_plan(result)
