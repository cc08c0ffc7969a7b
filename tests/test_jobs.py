import json
import re

import pytest

from slowfleet.cli import main
from slowfleet.jobs.config_reports import export_config_reports
from slowfleet.jobs.digest_stores import (
    DAILY_HISTORY,
    LATEST_DIGEST,
    merge_delivery,
    publish_latest,
)
from slowfleet.jobs.plan_capture import write_plan_capture_scripts
from slowfleet.operators.masking import sanitize_plans
from slowfleet.plans.metrics import statement_rates
from slowfleet.plans.schemas import schema_info
from slowfleet.session import session_settings
from slowfleet.sinks.store import read_table
from tests.support import (
    START_TIME,
    at,
    make_complete_settings,
    event,
    create_df,
    make_log_record,
    read_published_files,
    collect_sorted_rows,
    run,
    compute_query_id,
    write_exports,
    write_logs,
)

# Dummy secret that must never appear in a published file.
SECRET = "hunter2-planted"
ORDERS_DDL = "CREATE TABLE `orders` (\n  `id` int\n)"


def make_small_fleet():
    """Build a fleet where collection 1 completes, 2 is deferred, and 3 to 6 each fail for a different reason."""
    setting_overrides = {
        2: {"innodb_stats_on_metadata": "1"},
        3: {"innodb_version": "5.5.1"},
        4: {"log_output": None},
    }
    return {
        "collection_runs": [
            run(collection_id, f"db-{collection_id}") for collection_id in range(1, 7)
        ],
        "server_variables": [
            row
            for collection_id in range(1, 7)
            for row in make_complete_settings(
                collection_id, **setting_overrides.get(collection_id, {})
            )
        ],
        "log_files": [
            (collection_id, 1, "/slow.log", 100) for collection_id in (1, 2, 3, 4, 6)
        ],
        "slow_events": [
            event(i, f"SELECT * FROM orders WHERE a = '{SECRET}'", collection_id=i)
            for i in range(1, 6)
        ],
        "slow_log_chunks": [
            (
                1,
                0,
                START_TIME,
                make_log_record(f"DELETE FROM gone WHERE a = '{SECRET}';", use="crm"),
            )
        ],
        "table_definitions": [
            (collection_id, "shop", "orders", ORDERS_DDL) for collection_id in (1, 2)
        ],
        "plan_files": [
            (1, "A.txt", f"a = '{SECRET}'"),
            (1, "B.txt", SECRET),
            (1, "notes.txt", SECRET),
            (3, "A.txt", "x"),
        ],
        "cost_rows": [
            (
                1,
                "mysql",
                "server_cost",
                [{"field_name": "cost_value", "field_value": None}],
            )
        ],
    }


def test_capture_scripts_terminate_statements_without_executing_them(spark, tmp_path):
    # The DROP is a synthetic example of a stacked query that a log could contain.
    commented_sql = " SELECT a -- why;\n"
    stacked_sql = "SELECT 1; DROP TABLE t"
    input_dir = write_exports(
        tmp_path / "in",
        collection_runs=[run(1), run(2)],
        server_variables=make_complete_settings(1)
        + make_complete_settings(2, version="10.5.1-MariaDB", innodb_version="10.5.1"),
        slow_events=[
            event(7, commented_sql, query_time_us=1_500_000),
            event(8, stacked_sql, db=None),
            event(9, "COMMIT"),
        ],
    )
    log_dir = write_logs(
        tmp_path / "logs",
        {
            1: make_log_record("SELECT a;"),
            2: make_log_record("SELECT 5;", "1") + make_log_record(),
        },
    )
    entries_df = write_plan_capture_scripts(spark, input_dir, tmp_path / "out", log_dir)
    assert collect_sorted_rows(
        entries_df,
        "collection_id",
        "position",
        "source",
        "sample_no",
        "db",
        "explain_text",
    ) == [
        (1, 1, "event", 8, None, f"EXPLAIN FORMAT=JSON {stacked_sql}"),
        (1, 2, "event", 7, "shop", "EXPLAIN FORMAT=JSON SELECT a -- why"),
        (2, 1, "log", 2, None, "EXPLAIN FORMAT=JSON SELECT 1"),
    ]
    mysql_script, mariadb_script = read_published_files(tmp_path / "out").values()
    assert (
        f"USE `shop`;\ntee {compute_query_id(commented_sql)}.txt\nEXPLAIN FORMAT=JSON SELECT a -- why\n\\G\nSHOW WARN"
        in mysql_script
    )
    assert (
        "DROP" not in mysql_script
        and mysql_script.count("OPTIMIZER_TRACE") == mysql_script.count("notee\n") == 2
    )
    assert (
        "EXPLAIN EXTENDED SELECT 1" in mariadb_script and "EXTENDED" not in mysql_script
    )


def test_publish_latest_keeps_only_latest_collection_per_server(spark, tmp_path):
    events_df = create_df(
        spark, "slow_events", [event(i, collection_id=i) for i in (1, 2, 4, 5)]
    )
    batches = [
        ([run(1, "a", day=1), run(2, "b", day=1)], [("a", 1), ("b", 2)]),
        ([run(3, "a", day=3)], [("b", 2)]),
        ([run(4, "a", day=2), run(5, "b", day=1)], [("b", 5)]),
        ([run(1, "a", day=1), run(5, "b", day=1)], [("b", 5)]),
    ]
    for runs, expected in batches:
        publish_latest(create_df(spark, "collection_runs", runs), events_df, tmp_path)
        assert (
            collect_sorted_rows(
                read_table(spark, tmp_path, LATEST_DIGEST),
                "server_name",
                "collection_id",
            )
            == expected
        )


def test_history_merge_is_idempotent_across_replays_and_failed_commit(
    spark, tmp_path, stop_before_commit
):
    runs_df = create_df(spark, "collection_runs", [run(1)])
    initial_df = create_df(spark, "slow_events", [event(1), event(2, ts=at(86_400))])
    late_df = create_df(
        spark,
        "slow_events",
        [event(2, ts=at(86_400)), event(3, ts=at(-60), query_time_us=5)],
    )
    merge_delivery(initial_df, runs_df, tmp_path)
    with stop_before_commit():
        merge_delivery(late_df, runs_df, tmp_path)
    for batch_df in (late_df, initial_df, late_df):
        merge_delivery(batch_df, runs_df, tmp_path)
    history = collect_sorted_rows(
        read_table(spark, tmp_path, DAILY_HISTORY),
        "first_seen",
        "query_count",
        "total_time_us",
    )
    assert history == [(at(-60), 2, 1_000_005), (at(86_400), 1, 1_000_000)]


def test_cli_runs_job_and_saves_result(spark, tmp_path, capsys):
    input_dir = write_exports(tmp_path / "in", **make_small_fleet())
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "sanitize_plan_files",
                input_dir,
                "--output-dir",
                f"{tmp_path}/out",
                "--save",
                f"{tmp_path}/result",
            ]
        )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    assert len(read_published_files(tmp_path / "out")) == 3
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "digest_log_folder" in capsys.readouterr().out
