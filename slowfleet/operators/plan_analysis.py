"""Parse execution plans into table accesses and compare them with actual query costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.plan_text import (
    is_stored_table,
    extract_query_id,
    parse_table_accesses,
)
from slowfleet.operators.digest import (
    compute_shape_medians,
    compute_shape_totals,
    with_time_rank,
)
from slowfleet.operators.events import SHAPE_KEYS, collections_fit_in_task
from slowfleet.operators.masking import FILE_KEYS
from slowfleet.operators.settings import get_statistics_sampling
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.percentiles import Percentile, aggregate_with_percentiles
from slowfleet.scaling.running import with_row_number


def key_by_query_id(plan_rows: DataFrame) -> DataFrame:
    """Replace `file_name` with the `query_id` extracted from it, so that the rows can be joined to a digest."""
    return plan_rows.withColumn("query_id", extract_query_id(F.col("file_name"))).drop(
        "file_name"
    )


def list_table_accesses(plans: DataFrame) -> DataFrame:
    """Return one numbered row per table access of each plan, with its access type, index and estimated rows."""
    exploded = plans.select(
        *FILE_KEYS,
        F.posexplode(parse_table_accesses(F.col("plan_text"))).alias("index", "access")
    )
    return exploded.selectExpr(
        *FILE_KEYS, "index + 1 AS access_no", "access.*"
    ).distinct()


def attach_plans(events: DataFrame, masked_plans: DataFrame) -> DataFrame:
    """Return each collection's ranked shapes with their `masked_plan`, null where none was captured."""
    digest = with_time_rank(
        compute_shape_totals(events, "fingerprint"),
        "total_time_us",
        collections_fit_in_task(events),
    )
    return digest.join(key_by_query_id(masked_plans), SHAPE_KEYS, "left").selectExpr(
        *SHAPE_KEYS,
        "fingerprint",
        "query_count",
        "time_rank",
        "masked_text AS masked_plan"
    )


def is_full_scan() -> Column:
    """Return whether an access is a full scan of a stored table."""
    return (F.col("access_type") == "ALL") & is_stored_table(F.col("table_name"))


def rank_full_scans(events: DataFrame, accesses: DataFrame) -> DataFrame:
    """Rank each collection's full table scans by the total time of their query shape."""
    scans = (
        key_by_query_id(accesses)
        .filter(is_full_scan())
        .groupBy(*SHAPE_KEYS, "table_name")
        .agg(F.max("estimated_rows").alias("estimated_rows"))
        .join(compute_shape_totals(events, "fingerprint"), SHAPE_KEYS)
        .select(
            *SHAPE_KEYS,
            "table_name",
            "fingerprint",
            "estimated_rows",
            "query_count",
            "total_time_us"
        )
    )
    return with_row_number(
        scans,
        ["collection_id"],
        [F.desc("total_time_us"), "query_id", "table_name"],
        "scan_rank",
    )


def compute_row_estimate_errors(
    events: DataFrame, accesses: DataFrame, servers: DataFrame
) -> DataFrame:
    """Return the q-error (estimated vs. examined rows) of single-table plans, per statistics sampling configuration."""
    estimates = (
        key_by_query_id(accesses)
        .groupBy(*SHAPE_KEYS)
        .agg(F.expr("count(*) AS accesses"), F.expr("max(estimated_rows) AS estimate"))
        .filter("accesses = 1 AND estimate IS NOT NULL")
    )
    actuals = compute_shape_medians(events, "rows_examined").filter(
        "median IS NOT NULL"
    )
    errors = lookup_join(
        estimates.join(actuals, SHAPE_KEYS),
        get_statistics_sampling(servers),
        ["collection_id"],
    ).selectExpr(
        "mode",
        "sample_pages",
        "greatest(estimate, median, 1) / greatest(least(estimate, median), 1) AS error",
    )
    return aggregate_with_percentiles(
        errors,
        ["mode", "sample_pages"],
        [F.expr("count(*) AS plan_count")],
        {"median_error": Percentile("error", 50), "p95_error": Percentile("error", 95)},
    )
