"""Queries that break down a collection's slow query time and identify its causes."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.models.quality import record_quality_metrics
from slowfleet.models.query_time import compute_held_out_rmse, predict_held_out
from slowfleet.operators import concurrency, workload
from slowfleet.plans.inputs import Fleet
from slowfleet.scaling.staging import stage


def table_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return slow query time and lock waits per table, ranked to find each server's hot tables."""
    return workload.aggregate_load_by_table(Fleet(spark, input_dir).events)


def load_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return slow query time by database, user and client host, with subtotals."""
    return workload.rollup_load_by_client(Fleet(spark, input_dir).events)


def latency_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a log10 latency histogram per shape, to distinguish consistently from intermittently slow queries."""
    return workload.build_latency_histogram(Fleet(spark, input_dir).events)


def latency_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the executions that were far slower than the median for their shape on their server."""
    return workload.find_latency_outliers(Fleet(spark, input_dir).events)


def like_pattern_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the event count and total query time per shape and masked LIKE pattern."""
    return workload.aggregate_like_patterns(Fleet(spark, input_dir).events)


def slow_threshold_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how much of each collection's slow workload would be logged at other slow log thresholds."""
    fleet = Fleet(spark, input_dir)
    return workload.simulate_slow_log_thresholds(fleet.events, fleet.servers)


def peak_concurrency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return when slow query concurrency peaked on each server, and the total time any slow query was running."""
    return concurrency.compute_peak_concurrency(Fleet(spark, input_dir).events)


def lock_wait_suspects(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each long lock wait, return the number of concurrent writes on the same tables and the earliest one."""
    return concurrency.find_lock_suspects(Fleet(spark, input_dir).events)


def repeated_query_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the connections that ran one shape repeatedly, indicating application loops that should be batched."""
    return concurrency.find_repeated_runs(Fleet(spark, input_dir).events)


def query_time_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict query time for held-out statements, as a baseline for detecting unexplained slowness.

    The RMSE of the model and of a mean predictor are added to the quality metrics table in `output_dir`.
    """
    predictions = stage(predict_held_out(Fleet(spark, input_dir).events))
    record_quality_metrics(
        spark,
        "query_time_model",
        compute_held_out_rmse(predictions).first().asDict(),
        output_dir,
    )
    return predictions.drop("baseline")
