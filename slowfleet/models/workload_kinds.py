"""Cluster collections by their ten workload metrics so that similar servers can be tuned together."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.operators.counters import METRICS
from slowfleet.scaling.staging import materialize

MAX_ITERATIONS = 40
# K-means converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.01
SEED = 7


def cluster_workloads(
    servers_with_metrics: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return each collection's k-means `cluster` and its `distance` from that cluster's centroid.

    Per-second metrics are log-transformed because they span orders of magnitude. All ten metrics are standardized.
    """
    feature_exprs = [
        f"log1p({metric})" if metric.endswith(("_rate", "_per_sec")) else metric
        for metric in METRICS
    ]
    unscaled = materialize(
        servers_with_metrics.selectExpr(
            "collection_id",
            *[
                f"coalesce({expr}, 0D) AS {metric}"
                for expr, metric in zip(feature_exprs, METRICS)
            ],
        )
    )
    stats = unscaled.selectExpr(
        *[f"struct(avg({m}), stddev_pop({m}), min({m}) < max({m}))" for m in METRICS]
    ).first()
    scaled_exprs = [
        f"({metric} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        for metric, (mean, stddev, has_variance) in zip(METRICS, stats)
    ]
    points = unscaled.selectExpr(
        "collection_id", f"array({', '.join(scaled_exprs)}) AS point"
    )
    if not any(has_variance for _, _, has_variance in stats):
        return points.selectExpr("collection_id", "0 AS cluster", "0D AS distance")

    points = points.withColumn("features", array_to_vector("point"))
    k_means = KMeans(
        k=num_clusters,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster",
    )
    assignments = k_means.fit(points).transform(points)
    centroids = assignments.groupBy("cluster").agg(
        F.array(*[F.expr(f"avg(point[{axis}])") for axis in range(len(METRICS))]).alias(
            "centre"
        )
    )
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(METRICS))
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "collection_id", "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )
