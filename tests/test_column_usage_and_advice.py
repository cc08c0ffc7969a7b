import itertools
import random

import pytest
from pyspark.sql import functions as F

from slowfleet.functions.index_search import TOLERANCE, IndexDemand, best_index
from slowfleet.operators.column_mentions import column_mentions
from slowfleet.operators.column_usage import resolve_columns
from slowfleet.plans.schemas import index_advice
from slowfleet.scaling.staging import materialize
from tests.support import (
    event,
    create_df,
    collect_sorted_rows,
    run,
    compute_query_id,
    write_exports,
)


def table(name, columns, *indexes):
    lines = [
        f"  `{column}` {'text' if column == 'note' else 'int'}"
        for column in columns.split()
    ]
    return (
        f"CREATE TABLE `{name}` (\n"
        + ",\n".join([*lines, "  PRIMARY KEY (`id`)", *indexes])
        + "\n)"
    )


def view(name, query):
    return f"CREATE ALGORITHM=UNDEFINED DEFINER=`app`@`%` SQL SECURITY DEFINER VIEW `{name}` AS {query}"


TABLE_DEFINITIONS = {
    "orders": table(
        "orders",
        "id user_id state total Created note",
        "  KEY `by_user` (`user_id`,`state`)",
    ),
    "users": table("users", "id town email"),
    "big": view(
        "big",
        "select `o`.`total` AS `amount`,`u`.`town` AS `town` from (`orders` `o` join `users` `u` on(1))",
    ),
    "bigger": view("bigger", "select `big`.`amount` AS `Sum` from `shop`.`big`"),
    "circle": view("circle", "select `c`.`x` AS `x` from `circle` `c`"),
}
# Maps each statement to its expected column usages, formatted as "table.column usage comparison".
COLUMN_USAGE_CASES = {
    "SELECT * FROM orders WHERE STATE = 'from x' AND 5 < total ORDER BY created DESC LIMIT 3": (
        "orders.state filter equality, orders.total filter range, orders.Created sort order"
    ),
    "SELECT 1 FROM orders o, users AS u WHERE o.user_id = u.id AND town LIKE 'a%' AND email LIKE '%a'": (
        "orders.user_id join equality, users.id join equality, users.town filter range, users.email filter other"
    ),
    "SELECT town t, COUNT(*) FROM users u FORCE INDEX (x) LEFT JOIN orders USING (id) GROUP BY t ORDER BY 1, 2": (
        "users.id join equality, orders.id join equality, users.town group order, users.town sort order"
    ),
    "SELECT * FROM users WHERE id IN (SELECT user_id FROM orders WHERE id > 5 AND town = 'x')": (
        "users.id join equality, orders.user_id join equality, orders.id filter range, users.town filter equality"
    ),
    "WITH r AS (SELECT total AS t, o.* FROM orders o) SELECT 1 FROM (SELECT * FROM r) d WHERE d.t = 1 GROUP BY state": (
        "orders.total filter equality, orders.state group order"
    ),
    "SELECT id FROM users WHERE id = 1 UNION ALL SELECT id FROM orders WHERE DATE(created) = '2024-01-01'": (
        "users.id filter equality, orders.Created filter other"
    ),
    "SELECT EXTRACT(YEAR FROM created) FROM orders WHERE state = 1 AND (total = 1 OR id = 2)": (
        "orders.state filter equality, orders.total filter other, orders.id filter other"
    ),
    "UPDATE shop.orders SET total = 1 WHERE created BETWEEN NOW() - INTERVAL 1 DAY AND NOW()": (
        "orders.Created filter range"
    ),
    "DELETE FROM orders WHERE note IS NULL AND state <> 1 AND no_such_column = 2": (
        "orders.note filter equality, orders.state filter other"
    ),
    "INSERT INTO users (id) SELECT id FROM orders WHERE id = 1 ON DUPLICATE KEY UPDATE town = VALUES(town)": (
        "orders.id filter equality"
    ),
    "SELECT * FROM bigger WHERE sum > 3 FOR UPDATE": "orders.total filter range",
    "SELECT * FROM circle WHERE x = 1": "",
    "SELECT * FROM unknown WHERE a = 1": "unknown.a filter equality",
    "SELECT * FROM unknown JOIN other WHERE a = 1": "",
    "SELECT * FROM orders a JOIN orders b ON a.total = b.state LEFT JOIN users u ON (u.id = a.user_id + 1)": (
        "orders.total join equality, orders.state join equality, users.id join equality, orders.user_id join other"
    ),
}
# Maps each predicate on orders to the expected comparison type per column and the recommended index.
CONDITION_CASES = {
    "state + total = 5": ("state other, total other", None),
    "NOT (total = 1)": ("total other", None),
    "NOT 1 = total AND state NOT IN (1, 2) AND (id = 1) IS FALSE": (
        "total other, state other, id other",
        None,
    ),
    "total IS NOT NULL": ("total range", "total"),
    "CASE WHEN state = 1 AND id = 2 THEN total ELSE 0 END > 3": (
        "state other, id other, total other",
        None,
    ),
    "state = total": ("state other, total other", None),
    "(state, total) IN ((1,2),(3,4))": (
        "state equality, total equality",
        "state total",
    ),
    "((state = 1) AND (5 BETWEEN total AND 9)) && IF(id = 1, 2, 3)": (
        "state equality, total range, id other",
        "state total",
    ),
    "state = 1 || 'x' LIKE total": ("state other, total other", None),
}
COLUMN_USAGE_CASES |= {
    f"SELECT * FROM orders WHERE {condition}": ", ".join(
        f"orders.{comparison.replace(' ', ' filter ')}"
        for comparison in comparisons.split(", ")
    )
    for condition, (comparisons, _) in CONDITION_CASES.items()
}


@pytest.fixture(scope="module")
def usage(spark):
    events = [
        event(case_id, statement, collection_id=case_id)
        for case_id, statement in enumerate(COLUMN_USAGE_CASES)
    ]
    definitions = [
        (case_id, "shop", name, ddl)
        for case_id in range(len(COLUMN_USAGE_CASES))
        for name, ddl in TABLE_DEFINITIONS.items()
    ]
    return resolve_columns(
        create_df(spark, "slow_events", events * 2),
        create_df(spark, "table_definitions", definitions * 2),
    ).collect()


@pytest.mark.parametrize(("number", "statement"), list(enumerate(COLUMN_USAGE_CASES)))
def test_columns_resolve_to_base_tables(usage, number, statement):
    rows = [row for row in usage if row.collection_id == number]
    actual = [
        f"{row.table_name}.{row.column_name} {row.usage} {row.comparison}"
        for row in rows
    ]
    assert sorted(actual) == sorted(
        filter(None, COLUMN_USAGE_CASES[statement].split(", "))
    )
    assert all(
        row.via_view == ("bigger" in statement)
        and row.verified == (row.table_name != "unknown")
        for row in rows
    )


def test_malformed_and_deeply_nested_statements_do_not_raise(spark):
    rng = random.Random(9)
    words = "select from where as on join with union in order group by or using a b.c `d`".split()
    fuzzed_statements = [
        " ".join(rng.choices([*words, *"(()),.*`=10?é"], k=rng.randrange(30)))
        for _ in range(20_000)
    ]
    nested_query = "select a from (" * 5 + "select a from t" + ")" * 5
    self_join_ctes = ", ".join(
        f"q{n + 1} as (select * from q{n} x, q{n} y)" for n in range(3000)
    )
    texts = [
        nested_query,
        f"with {self_join_ctes} select 1 from q5 where a = 1 order by {'9' * 5000}",
        "select (" * 2000,
        *fuzzed_statements,
    ]
    mentions_df = column_mentions(
        create_df(spark, "text_id int, text string", list(enumerate(texts)))
    )
    actual = collect_sorted_rows(
        mentions_df, "text_id", "usage", "table_name", "column_key"
    )
    assert [row for row in actual if row[0] < 3] == [
        (0, "output", "t", "a"),
        (1, "filter", "q0", "a"),
    ]


def test_fingerprint_with_mixed_like_patterns_reports_both_comparisons(spark):
    events = [
        event(1, "DELETE FROM users WHERE town LIKE '%x'"),
        event(2, "DELETE FROM users WHERE town LIKE 'x%'"),
    ]
    usage_df = resolve_columns(
        create_df(spark, "slow_events", events),
        create_df(spark, "table_definitions", []),
    )
    assert collect_sorted_rows(usage_df, "column_name", "comparison") == [
        ("town", "other"),
        ("town", "range"),
    ]


@pytest.fixture(scope="module")
def advice(spark, tmp_path_factory):
    """Return recommendations (index columns, seconds saved, scan seen, command) by server, one server per workload."""
    workloads = {
        "mixed": {
            "orders WHERE total > 5 AND state = 1": 60,
            "orders WHERE state = 2": 40,
            "big WHERE town = 'x'": 10,
            "orders WHERE state = 1 AND user_id = 2": 900,
            "users WHERE email LIKE '%x'": 900,
            "users WHERE email LIKE 'x%'": 3,
            "orders WHERE created > 1": 1,
        },
        "wide": {
            "orders WHERE user_id = 7 AND note = 'x' AND total = 1 AND created = 1 AND state = 1": 100
        },
        "small table": {"orders WHERE state = 1 AND total = 1": 80},
        "one statement": {
            "orders o, users u WHERE o.total = 1 AND u.town > 'x' AND u.email = o.state": 10
        },
        **{
            condition: {f"orders WHERE {condition}": 1} for condition in CONDITION_CASES
        },
    }
    statements = [
        (n, *statement)
        for n, workload in enumerate(workloads.values())
        for statement in workload.items()
    ]
    events = [
        event(
            event_id,
            f"SELECT * FROM {text}",
            collection_id=collection_id,
            query_time_us=seconds * 10**6,
        )
        for event_id, (collection_id, text, seconds) in enumerate(
            [*statements, (99, "orders WHERE state = 5", 10)]
        )
    ]
    table_stats = {"db_name": "shop", "table_name": "orders", "cardinality": "8"}
    input_dir = write_exports(
        tmp_path_factory.mktemp("advice"),
        collection_runs=[
            *(run(n, name, day=1) for n, name in enumerate(workloads)),
            run(99, "small table"),
        ],
        slow_events=events * 2,
        table_definitions=[
            *[
                (n, "shop", name, ddl)
                for n in range(len(workloads))
                for name, ddl in TABLE_DEFINITIONS.items()
            ],
            (
                99,
                "shop",
                "orders",
                table("orders", "id state", "  KEY `since_dropped` (`state`)"),
            ),
        ],
        plan_files=[
            (
                0,
                compute_query_id(events[0]["sql_text"]) + ".txt",
                '"table_name": "orders",\n"access_type": "ALL"',
            )
        ],
        cost_rows=[
            (
                2,
                "mariadb",
                "table_stats",
                [{"field_name": k, "field_value": v} for k, v in table_stats.items()],
            )
        ],
        column_stats=[
            (1, "shop", "orders", "total", 0, 0),
            (2, "shop", "orders", "id", 1, 4),
            (99, "shop", "orders", "state", 2, None),
        ],
    )
    recommendations = {name: [] for name in workloads}
    for row in index_advice(spark, input_dir).orderBy("advice_rank").collect():
        recommendations[row.server_name].append(
            (
                row.index_columns,
                round(row.saving_us / 1e6, 6),
                row.scan_seen,
                row.command_text,
            )
        )
    return recommendations


def test_partition_size_stays_bounded_for_large_text_input(spark, monkeypatch):
    materialized_dfs = []
    module = "slowfleet.operators.column_mentions"
    monkeypatch.setattr(
        f"{module}.materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    texts_df = spark.range(4000).selectExpr(
        "id AS text_id", "'SELECT a FROM t WHERE b' || repeat('b', 1000) AS text"
    )
    assert column_mentions(texts_df).count() == 8000
    (tokens_df,) = [df for df in materialized_dfs if "token" in df.columns]
    texts_per_task = (
        tokens_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_distinct("text_id"))
    )
    assert max(count for _, count in texts_per_task.collect()) < 650


def test_advice_ranks_missing_indexes_by_marginal_saving(advice):
    assert advice["mixed"] == [
        (
            ["state", "total"],
            60 * 29 / 30 + 40 * 9 / 10,
            True,
            "ALTER TABLE `shop`.`orders` ADD INDEX (`state`, `total`)",
        ),
        (["town"], 9, False, "ALTER TABLE `shop`.`users` ADD INDEX (`town`)"),
        (["email"], 2, False, "ALTER TABLE `shop`.`users` ADD INDEX (`email`)"),
    ]
    assert [recommendation[:2] for recommendation in advice["one statement"]] == [
        (["total"], 9)
    ]


def test_advice_handles_wide_indexes_small_tables_and_earlier_collections(advice):
    ((columns, saving, _, command),) = advice["wide"]
    assert (sorted(columns), saving) == (
        ["Created", "note", "state", "total", "user_id"],
        99.9,
    )
    assert "`note`(191)" in command
    assert [recommendation[:2] for recommendation in advice["small table"]] == [
        (["state"], 80 * 7 / 8 + 10 / 2)
    ]


@pytest.mark.parametrize("condition", CONDITION_CASES)
def test_advice_recommends_indexes_only_for_sargable_predicates(advice, condition):
    assert [" ".join(columns) for columns, *_ in advice[condition]] == [
        *filter(None, [CONDITION_CASES[condition][1]])
    ]


def test_advice_prunes_unused_view_columns_and_satisfied_index_demands(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    for module in ("slowfleet.operators.advice", "slowfleet.scaling.graphs"):
        monkeypatch.setattr(
            f"{module}.materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
    input_dir = write_exports(
        tmp_path,
        collection_runs=[run(1)],
        slow_events=[
            event(1, "SELECT 1 FROM orders WHERE id = 1"),
            event(2, "SELECT 1 FROM narrow WHERE t = 1"),
        ],
        table_definitions=[
            (1, "shop", "orders", TABLE_DEFINITIONS["orders"]),
            (
                1,
                "shop",
                "narrow",
                view("narrow", "select `total` AS `t`,`state` AS `s` from `orders`"),
            ),
        ],
    )
    assert collect_sorted_rows(
        index_advice(spark, input_dir), "index_columns", "saving_us"
    ) == [(("total",), 900_000)]
    assert {df.count() for df in materialized_dfs if "baseline" in df.columns} == {1}
    assert {df.count() for df in materialized_dfs if "depth" in df.columns} == {1}


def test_index_search_is_within_tolerance_of_exhaustive_search():
    def compute_saving(index, rows):
        total = 0
        for equality_columns, factors, range_columns, *rest in rows:
            equality_prefix = list(
                itertools.takewhile(equality_columns.__contains__, index)
            )
            factor = (
                3 if set(index[len(equality_prefix) :][:1]) & set(range_columns) else 1
            )
            for column in equality_prefix:
                factor *= factors[equality_columns.index(column)]
            total += IndexDemand({}, [], *rest).gain(factor)
        return total

    rng = random.Random(4)
    candidate_indexes = [
        index
        for width in range(1, 6)
        for index in itertools.permutations("abcde", width)
    ]
    for _ in range(150):
        rows = [
            (
                equality_columns := rng.sample("abcde", rng.randrange(5)),
                rng.choices([1, 2, 10, 500], k=len(equality_columns)),
            )
            + (
                rng.sample("abcde", rng.randrange(3)),
                rng.choice([20, 1e9]),
                rng.choice([1, 1, 15]),
            )
            + (rng.choice([0, 0, 0.8]), rng.randint(1, 100))
            for _ in range(rng.randint(1, 8))
        ]
        ((columns, actual_saving),) = best_index((), iter(rows))
        assert actual_saving == pytest.approx(compute_saving(columns, rows))
        assert actual_saving * TOLERANCE >= max(
            compute_saving(index, rows) for index in candidate_indexes
        )
