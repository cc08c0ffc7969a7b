"""Record model evaluation metrics across runs."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from slowfleet.scaling.staging import new_scratch_path

logger = logging.getLogger(__name__)


def record_quality_metrics(
    spark: SparkSession,
    model_name: str,
    metrics: Mapping[str, float | None],
    output_dir: str | None,
) -> None:
    """Append rows (model, fitted_at, figure, value) to the Parquet table in `output_dir`, and log them."""
    output_dir = output_dir or new_scratch_path(spark, "model-quality")
    values = F.array([F.lit(value).cast("double") for value in metrics.values()])
    metric_cols = F.explode(F.map_from_arrays(F.lit(list(metrics)), values)).alias(
        "figure", "value"
    )
    metadata_cols = [
        F.lit(model_name).alias("model"),
        F.current_timestamp().alias("fitted_at"),
    ]
    spark.range(1, numPartitions=1).select(*metadata_cols, metric_cols).write.parquet(
        str(output_dir), mode="append"
    )
    logger.info(
        "%s on held-out rows: %s, stored in %s", model_name, metrics, output_dir
    )
