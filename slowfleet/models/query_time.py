"""Predict a statement's execution time from the work it did and where it ran.

A linear regression predicts log query time from row counts and lock wait time. Its residuals are
modeled with one offset per collection (capturing hardware) and one per query shape in that collection.
The offsets are DataFrames joined by key, so the model scales with the fleet without having to fit in memory.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.statements import is_write
from slowfleet.operators.events import SHAPE_KEYS, deduplicate_events
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import stage

HOLD_OUT_EVERY = 5
WORK_MEASURES = ("rows_examined", "rows_sent", "lock_time_us")
# Shrink each offset toward zero as if its group had this many extra events with zero residual.
PRIOR_EVENTS = 2.0
L2_REG_PARAM = 1e-4


def predict_held_out(events: DataFrame) -> DataFrame:
    """Train on 80% of the events and return predictions for the rest, with the training mean as `baseline`."""
    deduplicated = deduplicate_events(
        events,
        "query_id",
        "query_time_us",
        *WORK_MEASURES,
        is_write(F.col("fingerprint")).alias("is_write"),
    )
    log_exprs = [f"log1p(greatest({measure}, 0))" for measure in WORK_MEASURES]
    flag_exprs = [
        f"double({flag})"
        for flag in ("is_write", *(f"{measure} IS NULL" for measure in WORK_MEASURES))
    ]
    features = F.expr(
        f"array({', '.join([*log_exprs, *(f'pow({expr}, 2)' for expr in log_exprs), *flag_exprs])})"
    )
    examples = stage(
        deduplicated.select(
            "event_id",
            *SHAPE_KEYS,
            features.alias("features"),
            F.expr("log1p(query_time_us) AS log_time"),
            F.expr(f"event_id % {HOLD_OUT_EVERY} = 0 AS held_out"),
        )
    ).withColumn("features", array_to_vector("features"))

    training = examples.filter("NOT held_out")
    mean, stddev = training.agg(F.avg("log_time"), F.stddev_pop("log_time")).first()
    baseline = F.lit(mean or 0.0)
    if stddev:
        regression = LinearRegression(
            labelCol="log_time", solver="normal", regParam=L2_REG_PARAM
        ).fit(training)
        scored = regression.transform(examples).drop("features")
    else:
        scored = examples.withColumn("prediction", baseline).drop("features")

    for keys in (["collection_id"], SHAPE_KEYS):
        offsets = (
            scored.filter("NOT held_out")
            .groupBy(*keys)
            .agg(
                F.expr(
                    f"sum(log_time - prediction) / (count(*) + {PRIOR_EVENTS}D) AS offset"
                )
            )
        )
        scored = lookup_join(scored, offsets, keys, "left")
        scored = scored.withColumn(
            "prediction", F.expr("prediction + coalesce(`offset`, 0)")
        ).drop("offset")
    return scored.filter("held_out").select(
        "event_id",
        "collection_id",
        "log_time",
        F.col("prediction").alias("predicted_log_time"),
        baseline.alias("baseline"),
    )


def compute_held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of the training-mean baseline."""
    return predictions.selectExpr(
        "count(*) AS held_out_events",
        "sqrt(avg(pow(log_time - predicted_log_time, 2))) AS model_rmse",
        "sqrt(avg(pow(log_time - baseline, 2))) AS baseline_rmse",
    )
