"""An exact Jaccard similarity join over sets of strings.

Based on prefix filtering (Bayardo et al., 2007; Xiao et al., 2008): with features sorted by ascending
frequency, two similar sets must share a feature in their prefixes. Two extensions keep frequent
features from generating too many candidate pairs. Sets that differ only in features unique to them
are first merged into one equivalence class, and a frequent feature forms a blocking key only in
combination with a second feature.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.scaling.groups import get_max_group_rows
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import materialize

# A feature that occurs in at most this many sets is selective enough to be a blocking key on its own.
RARE_FEATURE_SETS = 32
# Sets that share a blocking key are compared in tiles. The tile size is the group row limit divided by this value.
TILE_DIVISOR = 100


class SimilarSets(NamedTuple):
    """Result of a similarity join.

    `members` is (id, class_id). `links` is (class_a, class_b, similarity), with one row per class pair.
    The similarity applies to any two distinct members, one from each linked class. A class is linked
    to itself when its own members are similar.
    """

    members: DataFrame
    links: DataFrame


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> SimilarSets:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`.

    `sets` has columns (id, features), where `features` is an array of distinct strings.
    """
    features = sets.selectExpr(
        "id", "size(features) AS size", "explode(features) AS feature"
    )
    shared_features = (
        features.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    members = materialize(
        lookup_join(features, shared_features, ["feature"])
        .groupBy("id", "size")
        .agg(F.expr("sort_array(collect_list(struct(holders, feature))) AS shared"))
        .filter(f"size(shared) >= {_ceil_product_sql(threshold, 'size')}")
        .withColumn(
            "class_id", F.expr("sha2(to_json(struct(size, shared.feature)), 256)")
        )
    )
    classes = members.drop("id").distinct()

    join_sides = [
        classes.selectExpr(
            f"class_id AS class_{side}",
            f"size AS size_{side}",
            f"shared.feature AS shared_{side}",
        )
        for side in "ab"
    ]
    pairs = lookup_join(
        lookup_join(
            _generate_candidate_pairs(classes, threshold), join_sides[0], ["class_a"]
        ),
        join_sides[1],
        ["class_b"],
    )
    links = (
        pairs.withColumn("overlap", F.expr("size(array_intersect(shared_a, shared_b))"))
        .filter(
            f"overlap >= {_ceil_product_sql(threshold, 'size_a + size_b - overlap')}"
        )
        .selectExpr(
            "class_a", "class_b", "overlap / (size_a + size_b - overlap) AS similarity"
        )
    )
    return SimilarSets(members.select("id", "class_id"), links)


def _ceil_product_sql(factor: Fraction, count_sql: str) -> str:
    return f"((({count_sql}) * {factor.numerator}L + {factor.denominator - 1}) DIV {factor.denominator})"


def _build_blocking_keys(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the blocking keys (`lead`) used to find candidate matches for each class.

    `reach` is an upper bound on the overlap of two classes, assuming this is the first key they share.
    """
    min_overlap = _ceil_product_sql(threshold, "size")
    prefix_end = f"CAST(size(shared) - {min_overlap} AS int)"
    is_rare = f"shared[first].holders <= {RARE_FEATURE_SETS}"
    max_second_index = (
        f"if({is_rare}, first, least({prefix_end} + 1, size(shared) - 1))"
    )
    return (
        classes.selectExpr("*", f"explode(sequence(0, {prefix_end})) AS first")
        .selectExpr("*", f"explode(sequence(first, {max_second_index})) AS second")
        .filter(f"second > first OR {is_rare} OR {min_overlap} = 1")
        .selectExpr(
            "class_id",
            "size",
            "xxhash64(shared[first].feature, shared[second].feature) AS lead",
            "size(shared) - second + int(second > first) AS reach",
        )
    )


def _generate_candidate_pairs(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each class with those of equal or larger set size that share a blocking key and could meet the threshold."""
    overlap_ratio = threshold / (1 + threshold)
    blocking_keys = materialize(_build_blocking_keys(classes, threshold))
    index_keys = blocking_keys.filter(
        f"reach >= {_ceil_product_sql(overlap_ratio, '2 * size')}"
    )
    rows_per_tile = max(get_max_group_rows(classes.sparkSession) // TILE_DIVISOR, 2)
    tile_counts = index_keys.groupBy("lead").agg(
        F.expr(f"count(*) DIV {rows_per_tile} + 1 AS tiles")
    )

    def build_salted_side(df: DataFrame, side: str, tile_sql: str) -> DataFrame:
        aliased_cols = [
            f"class_id AS class_{side}",
            f"size AS size_{side}",
            f"reach AS reach_{side}",
        ]
        return lookup_join(df, tile_counts, ["lead"]).selectExpr(
            "lead", f"{tile_sql} AS tile", *aliased_cols
        )

    return (
        build_salted_side(index_keys, "a", "pmod(xxhash64(class_id), tiles)")
        .join(
            build_salted_side(blocking_keys, "b", "explode(sequence(0, tiles - 1))"),
            ["lead", "tile"],
        )
        .filter("size_a < size_b OR size_a = size_b AND class_a <= class_b")
        .filter(
            f"least(reach_a, reach_b) >= {_ceil_product_sql(overlap_ratio, 'size_a + size_b')}"
        )
        .select("class_a", "class_b")
        .distinct()
    )
