import hashlib

from pyspark.sql import functions as F

from slowfleet.llm import bloom
from slowfleet.llm.bloom import BloomFilter, bloom_filter_join
from slowfleet.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from slowfleet.llm.queries import exact_duplicates
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    sort_rows,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(1, "Same"), (7, "sAME"), (None, "same"), (2, "É"), (3, "é"), (4, None), (5, "")],
    *[
        (6, "twice"),
        (6, "twice"),
        (6, "other"),
        (8, LONG_TEXT),
        (9, LONG_TEXT + "!"),
        (None, "alone"),
    ],
]


def test_finds_duplicate_groups_in_edge_case_rows(spark):
    groups = find_duplicate_groups(with_conflicting_columns(documents(spark, ROWS)))
    assert collect_sorted_rows(
        groups, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(
        [
            *[
                (1, 7, 3, False),
                (7, 7, 3, True),
                (None, 7, 3, False),
                (2, 2, 1, True),
                (3, 3, 1, True),
            ],
            *[
                (4, 5, 2, False),
                (5, 5, 2, True),
                (6, 6, 2, True),
                (6, 6, 2, False),
                (6, 6, 1, True),
            ],
            *[(8, 8, 1, True), (9, 9, 1, True), (None, None, 1, True)],
        ]
    )
    assert (
        groups.filter("doc_id = 7").first().text_sha256
        == hashlib.sha256(b"same").hexdigest()
    )


def test_keeps_one_complete_row_per_distinct_text(spark):
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        set(ROWS) - {(1, "Same"), (None, "same"), (4, None)}
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert (
        find_duplicate_groups(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = exact_duplicates(spark, str(data_dir / "sf0.01"))
    assert collect_sorted_rows(result) == run_reference_sql(
        "exact_duplicates", data_dir / "sf0.01"
    )
    assert_native_plan(result)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).union(spark.range(500))
    candidates, unique = BloomFilter.of_repeated_keys(df, ["id"]).split(df)
    assert candidates.filter("id < 500").count() == 1000
    assert unique.count() > 0.97 * 19_500


def test_results_are_unchanged_when_bloom_filter_exceeds_broadcast_limit(
    spark, monkeypatch
):
    docs = documents(spark, ROWS[:10])
    lookup = spark.range(0, 100, 7).withColumn("found", F.lit(True))

    def collect_results():
        return collect_sorted_rows(find_duplicate_groups(docs)), collect_sorted_rows(
            bloom_filter_join(spark.range(100), lookup, ["id"], "left")
        )

    expected = collect_results()
    for limit in (1, 0):
        monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", limit)
        assert collect_results() == expected
