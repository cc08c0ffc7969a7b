"""Check results that have no SQL equivalent against error bounds or accuracy on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slowfleet.catalog import EXPORTED_TABLES, discover_entry_points
from slowfleet.models.full_scans import area_under_curve, score_shapes
from slowfleet.models.query_time import compute_held_out_rmse, predict_held_out
from slowfleet.operators.counters import METRICS
from slowfleet.plans.inputs import Fleet
from slowfleet.plans.metrics import workload_clusters
from slowfleet.portable_sql import portable_sql
from tests.awkward_fleet import awkward_fleet
from tests.support import (
    make_complete_settings,
    event,
    create_df,
    query_exports,
    collect_sorted_rows,
    run,
)

DEGENERATE_FLEETS = {
    "empty": dict,
    "one row": lambda: {
        "collection_runs": [run(1)],
        "server_variables": make_complete_settings(1),
        "slow_events": [event(5)],
    },
    "awkward": awkward_fleet,
}


@pytest.fixture(scope="module")
def fleet(spark, data_dir):
    return Fleet(spark, data_dir / "sf0.01")


def generate_events_df(spark, num_events, **expressions):
    template_df = create_df(spark, "slow_events", [event(0)])
    events_df = template_df.selectExpr(
        f"explode(sequence(1L, {num_events}L)) AS event_id", "* EXCEPT (event_id)"
    ).repartition(7)
    return events_df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def test_query_time_model_beats_mean_baseline_without_target_leakage(fleet):
    predictions_df = predict_held_out(fleet.events)
    metrics = compute_held_out_rmse(predictions_df).first()
    assert (
        metrics.held_out_events > 1000
        and metrics.model_rmse < 0.6 * metrics.baseline_rmse
    )

    perturbed_time = F.expr(
        "if(event_id % 5 = 0 AND query_time_us >= 0, 1, query_time_us)"
    )
    perturbed_predictions_df = predict_held_out(
        fleet.events.withColumn("query_time_us", perturbed_time)
    )
    before, after = (
        dict(df.select("event_id", "predicted_log_time").collect())
        for df in (predictions_df, perturbed_predictions_df)
    )
    assert after == pytest.approx(before)


def test_full_scan_classifier_meets_auc_threshold_without_target_leakage(fleet):
    scores_df = score_shapes(fleet.events, fleet.accesses)
    test_pdf = scores_df.where("split = 'test'").toPandas()
    positive_scores, negative_scores = (
        test_pdf.scan_score[test_pdf.full_scan == label].to_numpy()
        for label in (True, False)
    )
    expected_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert expected_auc > 0.8 and area_under_curve(scores_df) == pytest.approx(
        expected_auc
    )

    perturbed_accesses_df = fleet.accesses.withColumn(
        "access_type", F.expr("if(file_name < '4', 'ALL', access_type)")
    )
    perturbed_scores_df = score_shapes(fleet.events, perturbed_accesses_df)
    before, after = (
        {row[:2]: row.scan_score for row in df.collect()}
        for df in (scores_df, perturbed_scores_df)
    )
    assert after == pytest.approx(before, abs=1e-6) and all(
        0 <= score <= 1 for score in before.values()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_workload_clusters_are_compact_and_converged(spark, data_dir, scale):
    metrics_pdf = query_exports(
        data_dir / scale, portable_sql("workload_metrics") + " ORDER BY collection_id"
    ).df()
    points = np.column_stack(
        [
            (
                np.log1p(metrics_pdf[m])
                if m.endswith(("_rate", "_per_sec"))
                else metrics_pdf[m]
            )
            for m in METRICS
        ]
    )
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )
    clusters_pdf = (
        workload_clusters(spark, data_dir / scale).orderBy("collection_id").toPandas()
    )

    assert sorted(set(clusters_pdf.cluster)) == [0, 1, 2, 3]
    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), clusters_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert (clusters_pdf.distance**2).sum() <= 0.7 * (points**2).sum()


def test_model_evaluation_metrics_are_saved(spark, data_dir, tmp_path):
    for name in ("query_time_model", "full_scan_classifier"):
        discover_entry_points(EXPORTED_TABLES)[name](
            spark, data_dir / "sf0.001", tmp_path
        )
    metrics = dict(
        collect_sorted_rows(spark.read.parquet(str(tmp_path)), "figure", "value")
    )
    assert (
        metrics["model_rmse"] < metrics["baseline_rmse"]
        and 0 <= metrics["area_under_curve"] <= 1
    )
