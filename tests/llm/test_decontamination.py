import re

import pyarrow.parquet as pq
import pytest

from slowfleet.llm import decontamination
from slowfleet.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from slowfleet.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark question.
QUESTION_TEMPLATE = "{} walks {} {} to school and meets {} on the way. {} then runs {} {} back home. How far does {} go in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3", "miles", "Bob", "Alice", "12", "miles", "Alice"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "name the largest known moon"),
    (3, "1 2 3 4 5 6 7 8 9 10"),
    (4, "yes"),
    (5, None),
    (6, ""),
]
CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "upper case": (ORIGINAL_QUESTION.upper(), 1, False),
    "title case, other spacing": (
        ORIGINAL_QUESTION.title().replace(" ", " \n").replace(".", ""),
        1,
        False,
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Émile", "4.5", "km", "Zoe", "Émile", "twenty", "km", "Émile"
        ),
        1,
        True,
    ),
    "one half": (" ".join(ORIGINAL_QUESTION.split()[:14]), 1, False),
    "a word put in": (ORIGINAL_QUESTION.replace("then", "then slowly"), 1, False),
    "two versions": (
        ORIGINAL_QUESTION.replace("Alice", "Kim")
        + " "
        + ORIGINAL_QUESTION.replace("Alice", "Lee"),
        1,
        True,
    ),
    "short item": ("Name the largest known moon!", 2, False),
    "the same numbers": ("1 2 3 4 5 6 7 8 9 10", 3, False),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Kim", "4", "km", "Zoe", "Lee", "7", "km", "Kim"),
        None,
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Kim", "4", "km", "Kim", "Kim", "7", "km", "Kim"),
        None,
        False,
    ),
    "one unit becomes two": (
        QUESTION_TEMPLATE.format("Kim", "4", "km", "Zoe", "Kim", "7", "hours", "Kim"),
        None,
        False,
    ),
    "slots of other types": (
        QUESTION_TEMPLATE.format("9", "Kim", "Lee", "8", "9", "Zoe", "Lee", "9"),
        None,
        False,
    ),
    "other numbers": ("11 12 13 14 15 16 17 18 19 20", None, False),
    "one phrase": ("to school and meets Bob on the way", None, False),
    "tiny item": ("yes", None, False),
}


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {text} {generate_text(-doc_id, 5)}")
        for doc_id, (text, *_) in enumerate(CASES.values())
    ]
    result = contamination_report(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS * 2)
    )
    return dict(zip(CASES, result.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_injected_passages(report, case):
    _, item_id, reparameterised = CASES[case]
    row = report[case]
    assert (row.item_id, row.reparameterised) == (item_id, reparameterised)
    assert row.contaminated == row.n_items == (item_id is not None)


def test_edge_case_rows_are_filtered_by_text_regardless_of_id(spark):
    clean_rows = [
        (1, "fine"),
        (None, "fine"),
        (2, None),
        (3, ""),
        (4, "twice"),
        (4, "twice"),
        (6, "x" * 1_000_000),
    ]
    contaminated_rows = [
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (5, "word " * 100_000 + ORIGINAL_QUESTION),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    decontaminated = drop_contaminated(
        docs,
        with_conflicting_columns(
            create_df(spark, BENCHMARK_SCHEMA, [(None, ORIGINAL_QUESTION)])
        ),
    )
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == sort_rows(
        clean_rows
    )
    assert_conflicting_columns_preserved(decontaminated)


def test_preamble_shared_by_items_and_documents_is_aligned_once(spark, monkeypatch):
    preamble = generate_text(700, 15)
    n_items = 40
    n_windows = 8
    items = [
        (item_id, f"{preamble} question {generate_text(800 + item_id, 20)}")
        for item_id in range(n_items)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 7)} {preamble} {generate_text(1000 + doc_id, 5)}",
        )
        for doc_id in range(300)
    ]
    original_held_items = decontamination._held_items
    pair_counts = []

    def record_pair_count(hits, rules):
        pair_counts.append(hits.count())
        return original_held_items(hits, rules)

    monkeypatch.setattr(decontamination, "_held_items", record_pair_count)
    result = contamination_report(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_sorted_rows(result, "doc_id", "n_items", "matched_words") == [
        (doc_id, n_items, 15) for doc_id, _ in rows
    ]
    assert pair_counts == [n_items * n_windows]


def test_documents_sharing_a_template_are_matched_independently(spark):
    reparameterised = CASES["other values"][0]
    inconsistent = CASES["one name becomes two"][0]
    rows = [
        (1, ORIGINAL_QUESTION),
        (2, f"see {ORIGINAL_QUESTION}"),
        (3, reparameterised),
        (4, inconsistent),
        (5, f"{ORIGINAL_QUESTION} {BENCHMARK_ITEMS[1][1]}"),
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    expected = [
        (1, 1, 26, 26),
        (2, 1, 26, 26),
        (3, 1, 26, 0),
        (5, 1, 26, 26),
        (5, 2, 5, 5),
    ]
    assert (
        collect_sorted_rows(
            matches, "doc_id", "item_id", "matched_words", "verbatim_words"
        )
        == expected
    )


def test_empty_tables(spark):
    assert (
        contamination_report(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        not contamination_report(
            documents(spark, [(1, ORIGINAL_QUESTION)]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        )
        .first()
        .contaminated
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    def load_normalized_texts(table, id_column):
        rows = pq.read_table(data_dir / "sf0.01" / f"{table}.parquet").to_pylist()
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    items = load_normalized_texts("benchmark", "item_id").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in load_normalized_texts("documents", "doc_id").items()
    ]
    result = benchmark_contamination(spark, str(data_dir / "sf0.01"))
    assert collect_sorted_rows(result, "doc_id", "contaminated") == sorted(expected)
    assert_native_plan(result)
