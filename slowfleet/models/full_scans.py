"""Predict which query shapes do a full table scan, training on shapes with captured execution plans."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.plan_text import is_stored_table
from slowfleet.operators.events import SHAPE_KEYS, deduplicate_events
from slowfleet.operators.plan_analysis import key_by_query_id
from slowfleet.scaling.staging import materialize

# Hold out a quarter of the shapes for testing. Splitting by query id gives the same split on every server.
TEST_ID_DIGITS = "[0-3]"
L2_REG_PARAM = 0.001
MAX_ITERATIONS = 20
# Fingerprint patterns that affect whether an index can be used.
TEXT_FEATURE_PATTERNS = (
    r"^select",
    r"^(?:insert|replace)",
    r"^update",
    r"^delete",
    r" where ",
    r" join ",
    r" or ",
    r" union ",
    r"\( ?select ",
    r" group by ",
    r" order by ",
    r" limit ",
    r" like \?",
    r" between ",
    r" in \(",
    r"[^<>!]= ?\?",
    r"[<>]=? ?\?",
    r"<>|!=",
    r"\) ?(?:=|<|>|like)",
    r"\bid`? ?(?:=|in) ?[(?]",
    r"_id`? ?(?:=|in) ?[(?]",
)


def score_shapes(events: DataFrame, accesses: DataFrame) -> DataFrame:
    """Return each query shape's `split`, its `full_scan` label if it has a plan, and a `scan_score` from 0 to 1.

    Features come only from the digest statistics and the fingerprint; plans are used only for labels.
    """
    labels = (
        key_by_query_id(accesses)
        .filter(F.col("access_type").isNotNull() & is_stored_table(F.col("table_name")))
        .groupBy(*SHAPE_KEYS)
        .agg(F.expr("bool_or(access_type = 'ALL') AS full_scan"))
    )
    split = (
        F.when(F.col("full_scan").isNull(), "unlabelled")
        .when(F.col("query_id").rlike(f"^{TEST_ID_DIGITS}"), "test")
        .otherwise("train")
    )
    examples = materialize(
        _build_shape_features(events)
        .join(labels, SHAPE_KEYS, "left")
        .select(*SHAPE_KEYS, split.alias("split"), "full_scan", "features")
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("full_scan").cast("double"),
        }
    )

    train_df = examples.filter("split = 'train'")
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        scored = examples.withColumn(
            "scan_score", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        model = LogisticRegression(regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS).fit(
            train_df
        )
        scored = model.transform(examples).withColumn(
            "scan_score", vector_to_array("probability")[1]
        )
    return scored.select(*SHAPE_KEYS, "split", "full_scan", "scan_score")


def area_under_curve(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or None if it is empty."""
    test_df = scores.filter("split = 'test'").selectExpr(
        "scan_score AS rawPrediction", "double(full_scan) AS label"
    )
    return (
        None if test_df.isEmpty() else BinaryClassificationEvaluator().evaluate(test_df)
    )


def _build_shape_features(events: DataFrame) -> DataFrame:
    deduplicated = deduplicate_events(
        events, "query_id", "fingerprint", "query_time_us", "rows_sent", "rows_examined"
    )
    agg_exprs = [
        "count(*)",
        "avg(query_time_us)",
        "avg(rows_sent)",
        "avg(rows_examined)",
        "min(rows_examined)",
        "max(rows_examined)",
        "try_divide(avg(rows_examined), greatest(avg(rows_sent), 1))",
    ]
    numeric_features = F.array(
        *[F.expr(f"log1p(greatest({agg_expr}, 0))") for agg_expr in agg_exprs]
    )
    shape_stats = deduplicated.groupBy(*SHAPE_KEYS, "fingerprint").agg(
        numeric_features.alias("numbers")
    )
    return shape_stats.select(
        *SHAPE_KEYS, F.concat("numbers", _text_features()).alias("features")
    )


def _text_features() -> Column:
    return F.array(
        *[F.col("fingerprint").rlike(pattern) for pattern in TEXT_FEATURE_PATTERNS]
    ).cast("array<double>")
