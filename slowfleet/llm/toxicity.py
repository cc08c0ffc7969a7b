"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon used for the density features is learned from the labels. To avoid target leakage, the
labelled texts are split into folds, and each fold's features use a lexicon fitted on the other
folds. The trees are trained on all folds but one, which is held out for calibration. A score
depends only on the text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.batches import use_small_batches
from slowfleet.llm.documents import pack_documents, text_or_empty, unpack_documents
from slowfleet.llm.toxicity_features import distinct_terms, features
from slowfleet.scaling.expressions import explode_non_null
from slowfleet.scaling.staging import repartition_if_small, stage

FOLDS = 4
CALIBRATION_FOLD = 0
MIN_TERM_WEIGHT = 0.2
CONFIDENCE_Z = 2.0
# Isotonic regression has flat steps. Blending in this fraction of the uncalibrated score preserves ranking within them.
UNCALIBRATED_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If either class is missing from the labels, `trees` is None and every score is `base_rate`."""

    base_rate: float
    lexicon: Mapping[str, float] | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return every row with its `score` from 0 to 1. Null text is scored as an empty string."""
        return unpack_documents(self._scored(docs), score=F.col("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return unpack_documents(self._scored(docs).filter(F.col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return pack_documents(docs).withColumn("score", F.lit(self.base_rate))
        features_df = pack_documents(repartition_if_small(docs)).withColumn(
            "features",
            array_to_vector(features(text_or_empty("row.text"), self.lexicon)),
        )
        score = (1 - UNCALIBRATED_SHARE) * F.col(
            "calibrated"
        ) + UNCALIBRATED_SHARE * F.col("estimate")
        return self.calibration.transform(
            _with_prediction(self.trees, features_df)
        ).withColumn("score", score)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 30_000,
    max_terms: int = 50_000,
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, toxic), using at most `max_labelled_rows` documents sampled by id hash.

    Labels with a null id or value, or no matching document, are ignored. Conflicting labels for an
    id or text are resolved by majority vote, with ties counted as toxic. If an id has several texts,
    the one with the lowest hash is used. The lexicon keeps the top `max_terms` terms by weight.
    """
    examples = stage(_sample_training_examples(docs, labels, max_labelled_rows))
    counts = {
        (row.fold, row.label): row["count"]
        for row in examples.groupBy("fold", "label").count().collect()
    }
    base_rate = sum(count * label for (_, label), count in counts.items()) / max(
        sum(counts.values()), 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    with use_small_batches(docs.sparkSession):
        *fold_lexicons, lexicon = _fit_lexicons(
            repartition_if_small(examples), base_rate, max_terms
        )
    fold_dfs = [
        examples.filter(F.col("fold") == fold).select(
            "fold", "label", features(F.col("text"), fold_lexicon).alias("values")
        )
        for fold, fold_lexicon in enumerate(fold_lexicons)
    ]
    # The data is bounded and narrow. A single sorted partition makes training reproducible across clusters.
    features_df = stage(
        reduce(DataFrame.union, fold_dfs)
        .repartition(1)
        .sortWithinPartitions("fold", "label", "values")
    )
    train_df = calibration_df = features_df.coalesce(1).withColumn(
        "features", array_to_vector("values")
    )
    if len({(fold == CALIBRATION_FOLD, label) for fold, label in counts}) == 4:
        train_df, calibration_df = (
            train_df.filter(f"fold {op} {CALIBRATION_FOLD}") for op in ("!=", "=")
        )
    min_leaf_size = min(max(sum(counts.values()) // 100, 1), 20)
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minInstancesPerNode=min_leaf_size,
        maxBins=128,
        seed=0,
    )
    gbt_model = classifier.fit(train_df)
    calibrator = IsotonicRegression(featuresCol="estimate", predictionCol="calibrated")
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        calibrator.fit(_with_prediction(gbt_model, calibration_df)),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return at most `limit` rows of (text, label, fold), deduplicated by text to prevent leakage across folds."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("boolean").cast("double")).alias("votes"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "votes")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .groupBy("text")
        .agg((F.avg("votes") >= 0.5).cast("int").alias("label"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
    )


def _fit_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[dict[str, float]]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon fitted on all folds."""
    occurrences = explode_non_null(
        examples.withColumn("terms", distinct_terms(F.col("text"))), "terms", "term"
    )
    labels = [
        F.when(F.col("fold") != held_out_fold, F.col("label"))
        for held_out_fold in range(FOLDS + 1)
    ]
    weights = F.array(
        [_term_weight(F.sum(label), F.count(label), base_rate) for label in labels]
    )
    top_terms = (
        occurrences.groupBy("term")
        .agg(weights.alias("weights"))
        .filter(F.array_max("weights") >= MIN_TERM_WEIGHT)
        .orderBy(F.array_max("weights").desc(), "term")
        .take(max_terms)
    )
    return [
        {
            term: weights[index]
            for term, weights in top_terms
            if (weights[index] or 0) >= MIN_TERM_WEIGHT
        }
        for index in range(FOLDS + 1)
    ]


def _term_weight(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled to 0 at the base rate and 1 at 100% toxic."""
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * F.sqrt(
        F.try_divide(n_toxic * (n_total - n_toxic), n_total) + z_squared / 4
    )
    return ((n_toxic + z_squared / 2 - margin) / (n_total + z_squared) - base_rate) / (
        1 - base_rate
    )


def _with_prediction(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("estimate", vector_to_array("probability")[1])
