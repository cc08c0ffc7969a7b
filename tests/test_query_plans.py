"""Check properties of Spark's physical plans that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from slowfleet.catalog import EXPORTED_TABLES, discover_entry_points
from slowfleet.jobs.log_digest import stage_records
from slowfleet.operators.masking import sanitize_plans
from slowfleet.scaling.groups import MAX_GROUP_ROWS_CONF
from slowfleet.scaling.staging import SMALL_INPUT_BYTES_CONF
from slowfleet.session import session_settings
from slowfleet.sources.exports import Exports
from tests.support import make_log_record, write_logs

QUERIES = discover_entry_points(EXPORTED_TABLES)


@pytest.fixture
def staged(monkeypatch):
    """Capture the intermediate DataFrames that a query checkpoints or writes to Parquet."""
    staged_dfs = []
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, *args, **kwargs: staged_dfs.append(self._df)
        or original_parquet(self, *args, **kwargs),
    )
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda self: staged_dfs.append(self.select("*")) or original_checkpoint(self),
    )
    return staged_dfs


@pytest.fixture
def plan_of(spark, data_dir, capsys, staged):
    """Return a function that captures a query's plans with small-input repartitioning and auto-broadcast disabled."""
    large_input_conf = {
        SMALL_INPUT_BYTES_CONF: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }

    def explain(name, last_only=False):
        with session_settings(spark, large_input_conf):
            result_df = QUERIES[name](spark, data_dir / "sf0.001")
            for df in [result_df] if last_only else [*staged, result_df]:
                df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["query_tables", "like_pattern_profile", "index_usage", "query_plans"]
)
def test_each_statement_is_fingerprinted_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("(?+)") == 1
    assert not re.search(
        "Filter .*regexp_|CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition",
        plan,
    )


@pytest.mark.parametrize("name", ["query_tables"])
def test_raw_statements_are_not_shuffled(plan_of, name):
    assert not re.search("(Exchange|Aggregate).*sql_text", plan_of(name))


def test_small_log_files_are_coalesced_into_few_tasks(spark, tmp_path):
    records_df = stage_records(
        spark, write_logs(tmp_path, dict.fromkeys(range(300), make_log_record()))
    )
    assert records_df.count() == 300
    assert len(records_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1


def test_masking_with_large_dictionaries_reuses_plan_text_shuffle(spark, data_dir):
    with session_settings(spark, {MAX_GROUP_ROWS_CONF: 50, SMALL_INPUT_BYTES_CONF: 0}):
        masked_df = sanitize_plans(
            Exports(spark, data_dir / "sf0.001").table("plan_files")
        )
        masked_df.collect()
    final_plan = (
        masked_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FlatMapCoGroupsInArrow") == 3
    assert len(re.findall("ReusedExchange.*plan_text", final_plan)) == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("latency_histogram")
    assert re.search(
        r"PushedFilters: .*IsNull\(parse_error\).*GreaterThanOrEqual\(query_time_us,0\)",
        plan,
    )
    assert "user_name" not in plan and "rows_sent" not in plan


def test_unused_fingerprints_are_not_computed(plan_of):
    assert "regexp_replace" not in plan_of("peak_concurrency")


def test_general_info_shuffles_each_input_once(plan_of):
    assert plan_of("general_info").count("Exchange hashpartitioning") == 3
