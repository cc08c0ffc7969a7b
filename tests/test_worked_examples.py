"""Hand-computed results covering ties, nulls and boundary values, to catch bugs shared by a query and its SQL."""

from typing import NamedTuple

import pytest

from slowfleet.catalog import EXPORTED_TABLES, discover_entry_points
from tests.support import (
    at,
    event,
    collect_sorted_rows,
    run,
    make_setting_rows,
    compute_query_id,
    write_exports,
)

QUERIES = discover_entry_points(EXPORTED_TABLES)
CONCURRENT_QUERIES = 6
SECONDS_PER_DAY = 86_400
MAX_BIGINT = 2**63 - 1
SELECT = compute_query_id("SELECT 1")
COMMIT = compute_query_id("COMMIT")


class Example(NamedTuple):
    """A query's input `tables` and expected `rows`, compared on `columns` (all columns by default)."""

    query: str
    tables: dict
    rows: list[tuple]
    columns: str = ""


def servers(*settings: dict, names: str = "abcdefgh") -> dict:
    """Build daily collections 1, 2, ..., taking one-letter server names from `names` and defaulting to MySQL 8.0."""
    rows_per_run = [
        make_setting_rows(n, **{"innodb_version": "8.0.1", **values})
        for n, values in enumerate(settings, 1)
    ]
    runs = [run(n + 1, names[n], day=n) for n in range(len(settings))]
    return {
        "collection_runs": runs,
        "server_variables": [row for run_rows in rows_per_run for row in run_rows],
    }


def events(*fields: dict) -> dict:
    """Build events with IDs 1, 2, ..., plus a duplicate of the first event."""
    rows = [event(n, **values) for n, values in enumerate(fields, 1)]
    return {"slow_events": rows + rows[:1]}


def make_timed_events(*query_times_us: int, **fields) -> list[dict]:
    return [
        {"query_time_us": query_time_us, **fields} for query_time_us in query_times_us
    ]


def make_cost_row(
    collection_id: int, family: str, table_name: str, **fields: str | None
) -> tuple:
    return (
        collection_id,
        family,
        table_name,
        [{"field_name": name, "field_value": value} for name, value in fields.items()],
    )


def table(
    name: str, *definitions: str, collection_id: int = 1, options: str = ""
) -> tuple:
    return (
        collection_id,
        "shop",
        name,
        f"CREATE TABLE `{name}` (\n  " + ",\n  ".join(definitions) + f"\n){options}",
    )


def view(name: str, query: str) -> tuple:
    return 1, "shop", name, f"CREATE ALGORITHM=MERGE VIEW `{name}` AS select 1 {query}"


def make_cascade_constraint(parent_table: str, action: str = "DELETE") -> str:
    return f"CONSTRAINT `k` FOREIGN KEY (`p`) REFERENCES {parent_table} (`id`) ON {action} CASCADE"


def make_plan_file_row(
    query_id: str, *accesses: tuple, collection_id: int = 1
) -> tuple:
    templates = [
        '"table_name": "{}",',
        '"access_type": "{}",',
        '"key": "{}",',
        '"rows": {}',
    ]
    lines = [
        line.format(value)
        for access in accesses
        for line, value in zip(templates, access)
        if value is not None
    ]
    return collection_id, f"{query_id}.txt", "\n".join(lines)


MARIADB_SETTINGS = {"version": "10.5.1-MariaDB", "innodb_version": "10.5.1"}
DIGEST_EVENTS = events(
    {
        "query_time_us": 40,
        "lock_time_us": 1,
        "rows_sent": 7,
        "ts": at(5),
        "sql_text": "SELECT 'first' -- c\n",
    },
    {"query_time_us": 40, "lock_time_us": 4, "rows_sent": 0},
    {"query_time_us": 10, "lock_time_us": None, "rows_sent": 2, "ts": at(9)},
    {"query_time_us": 20, "lock_time_us": 2, "rows_sent": 2},
    {"query_time_us": 110, "sql_text": "COMMIT", "rows_examined": 6},
    *[{"query_time_us": -1}, {"ts": None}, {"parse_error": "torn"}, {"sql_text": None}],
)
COST_INPUT_TABLES = servers(
    {}, MARIADB_SETTINGS, {"innodb_version": "5.6.1"}, {}, {"innodb_version": "5.5.1"}
) | {
    "cost_rows": [
        *[
            make_cost_row(
                1,
                "mysql",
                "server_cost",
                cost_name="x",
                cost_value="3",
                default_value="2",
            )
        ]
        * 2,
        make_cost_row(
            1,
            "mysql",
            "engine_cost",
            cost_name="y",
            cost_value="0.5",
            default_value="0",
        ),
        make_cost_row(1, "mysql", "table_stats", cost_name="z", cost_value="1"),
        *[
            make_cost_row(2, "mariadb", "index_stats"),
            make_cost_row(2, "mysql", "server_cost", cost_name="x", cost_value="1"),
        ],
        *[
            make_cost_row(
                collection, "mysql", "server_cost", cost_name="x", cost_value="1"
            )
            for collection in (3, 5)
        ],
    ]
}
COST_ROWS = [
    *[
        (1, "mysql", "engine_cost"),
        (1, "mysql", "server_cost"),
        (2, "mariadb", "index_stats"),
    ],
    *[(3, "unsupported", None), (4, "mysql", None)],
]
INDEXED_TABLE = table(
    "t",
    *[
        "PRIMARY KEY (`id`)",
        "KEY `b` (`x`)",
        "KEY `a` (`x`)",
        "KEY `c` (`id`) COMMENT ')'",
        "KEY `c` (`z`)",
    ],
    *[
        "UNIQUE KEY `u` (`y`(32), `x`)",
        "KEY `d` (`y`(32))",
        "FULLTEXT KEY `f` (`y`)",
        "KEY `e` (`y`)",
        "KEY `cut` (`x`",
    ],
)
OVERFLOW_EVENTS = events(
    *make_timed_events(
        MAX_BIGINT,
        MAX_BIGINT,
        sql_text="DELETE FROM t",
        rows_examined=MAX_BIGINT,
        lock_time_us=MAX_BIGINT,
    ),
    *make_timed_events(5, collection_id=2),
)


def test_peers_with_equal_metrics_get_equal_percentile_ranks(spark, tmp_path):
    counter_rows = [
        (n, name, value)
        for n, count in enumerate("1139", 1)
        for name, value in [("Uptime", "1"), ("Innodb_log_waits", count)]
    ]
    input_dir = write_exports(
        tmp_path,
        **servers({}, {}, {}, {}, MARIADB_SETTINGS),
        status_counters=counter_rows,
    )
    ranks_df = QUERIES["metric_peer_ranks"](spark, input_dir)
    assert ranks_df.count() == 50
    assert collect_sorted_rows(
        ranks_df.filter("metric = 'idb_log_waits_per_sec'").drop("metric")
    ) == [
        *[
            (1, "8.0", 1, 4, 1, 0),
            (2, "8.0", 1, 4, 1, 0),
            (3, "8.0", 3, 4, 1, 0.5),
            (4, "8.0", 9, 4, 1, 0.75),
        ],
        (5, "10.5", 0, 1, 0, 0),
    ]
