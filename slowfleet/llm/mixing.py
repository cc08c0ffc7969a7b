"""Source mixing to target weights using Poisson resampling.

A source's sampling rate is its target output size divided by its input size. The number of copies
of each document is Poisson-distributed with that mean, drawn by inverse transform sampling from a
hash of the document. The mixture is therefore deterministic for a given seed, regardless of
partitioning or task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.documents import KEY, pack_documents, text_or_empty, unpack_documents
from slowfleet.scaling.groups import broadcast_if_small
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import stage

# A sum of Poisson draws is also Poisson, so large rates are split into draws with at most this mean.
MAX_DRAW_MEAN = 8
# At that mean, P(count >= 48) is below 2^-53, the resolution of the uniform samples.
COUNTS_PER_DRAW = 48
UNIFORM_BITS = 53


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return (source, size, target_share, rate) for each source, treating null as a regular source.

    Sizes and shares are measured in bytes of text, plus one separator byte per document. If
    `weights` is given, unlisted sources get zero weight and sources missing from the corpus are
    ignored. Otherwise, each source's weight is size ** (1 / `temperature`), which upsamples small
    sources. The expected output size is `epochs` times the input size.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and weights and epochs finite and not negative"
        )
    sources = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sources = lookup_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    sources = stage(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document at its source's `rate` and return the copies in a global random order.

    If `numbered` is true, include `copy_no`, which identifies each copy of a document, and the sort
    key `shuffle_key`. Null ids and texts are sampled normally, and rows with the same id and text
    get the same number of copies. Sources without a rate are dropped.
    """
    num_draws = F.ceil(F.col("rate") / MAX_DRAW_MEAN)
    sampling_params = rates.filter("rate > 0").select(
        "source", num_draws.alias("draws"), (F.col("rate") / num_draws).alias("mean")
    )
    packed_docs = pack_documents(docs).withColumn(
        "source", F.col("row.source").cast("string")
    )
    copies = (
        lookup_join(packed_docs, broadcast_if_small(sampling_params), ["source"])
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)))
        .withColumn(
            "uniform",
            _hash_to_uniform(F.xxhash64(F.lit(seed), F.lit("count"), "draw", *KEY)),
        )
        .select(
            "*",
            F.posexplode(
                F.array_repeat(
                    F.lit(0), poisson_quantile(F.col("uniform"), F.col("mean"))
                )
            ),
        )
        .withColumn("copy_no", F.col("pos") * F.col("draws") + F.col("draw"))
        .select(
            "row",
            "copy_no",
            F.xxhash64(F.lit(seed), F.lit("order"), "copy_no", *KEY).alias(
                "shuffle_key"
            ),
        )
        .orderBy("shuffle_key")
    )
    return unpack_documents(
        copies, **{name: F.col(name) for name in ("copy_no", "shuffle_key") if numbered}
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`, for means up to `MAX_DRAW_MEAN`."""

    def make_state(
        count: Column, mass: Column, remaining_probability: Column
    ) -> Column:
        return F.struct(
            count.alias("count"),
            mass.alias("mass"),
            remaining_probability.alias("unspent"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["mass"] * mean / count, acc["unspent"] - acc["mass"]
        )
        return F.when(acc["unspent"] >= acc["mass"], next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.lit(COUNTS_PER_DRAW))
    return F.aggregate(
        counts,
        make_state(F.lit(0), F.exp(-mean), probability),
        update_state,
        lambda acc: acc["count"],
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - UNIFORM_BITS) / float(
        1 << UNIFORM_BITS
    )
