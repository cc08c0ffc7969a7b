"""Queries on captured execution plans: literal masking and table access analysis."""

from pyspark.sql import DataFrame, SparkSession

from slowfleet.models.full_scans import area_under_curve, score_shapes
from slowfleet.models.quality import record_quality_metrics
from slowfleet.operators import history, masking, plan_analysis
from slowfleet.plans.inputs import Fleet


def scan_plan_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the plans in each collection's directory as numbered lines, ignoring other files."""
    return masking.split_into_numbered_lines(Fleet(spark, input_dir).plans.distinct())


def quoted_literals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct single-quoted literals in each collection's plans."""
    return masking.extract_single_quoted_literals(
        masking.split_into_numbered_lines(Fleet(spark, input_dir).plans)
    )


def condition_literals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct double-quoted literals in the condition and message lines of each collection's plans."""
    return masking.extract_condition_literals(
        masking.split_into_numbered_lines(Fleet(spark, input_dir).plans)
    )


def literal_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each literal in a collection's plans to its masking code. No job publishes this mapping."""
    return masking.build_dictionary(
        masking.split_into_numbered_lines(Fleet(spark, input_dir).plans)
    )


def mask_literals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the numbered lines of each plan, with its collection's literals replaced by their masking codes."""
    return masking.split_into_numbered_lines(
        masking.sanitize_plans(Fleet(spark, input_dir).table("plan_files")),
        "masked_text",
    )


def query_plans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ranked query shape with its masked execution plan."""
    fleet = Fleet(spark, input_dir)
    return plan_analysis.attach_plans(
        fleet.events, masking.sanitize_plans(fleet.table("plan_files"))
    )


def masking_leak_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Locate potentially sensitive values left in masked plans and in definitions, for review before sharing."""
    fleet = Fleet(spark, input_dir)
    return masking.audit_leaks(
        masking.sanitize_plans(fleet.table("plan_files")), fleet.definitions
    )


def plan_table_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each plan's table accesses with their access type, index and estimated rows."""
    return Fleet(spark, input_dir).accesses


def full_scan_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the query shapes with a full table scan, ranked by slow query time."""
    fleet = Fleet(spark, input_dir)
    return plan_analysis.rank_full_scans(fleet.events, fleet.accesses)


def plan_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the queries whose join order, access type or index changed between a server's collections."""
    fleet = Fleet(spark, input_dir)
    return history.changed_plans(fleet.plans, fleet.runs)


def row_estimate_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the optimizer's row estimation error for each statistics sampling configuration."""
    fleet = Fleet(spark, input_dir)
    return plan_analysis.compute_row_estimate_errors(
        fleet.events, fleet.accesses, fleet.servers
    )


def full_scan_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each shape's probability of a full table scan, which is most useful for shapes without a plan.

    The ROC AUC on the test set is added to the quality metrics table in `output_dir`.
    """
    fleet = Fleet(spark, input_dir)
    scores = score_shapes(fleet.events, fleet.accesses)
    record_quality_metrics(
        spark,
        "full_scan_classifier",
        {"area_under_curve": area_under_curve(scores)},
        output_dir,
    )
    return scores
