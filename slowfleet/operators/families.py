"""Near-duplicate detection for query shapes, based on the word bigrams in their fingerprints."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.operators.digest import sum_partial_totals
from slowfleet.operators.events import deduplicate_events, get_valid_events
from slowfleet.scaling.graphs import connected_components
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.similarity import SimilarSets, find_similar_sets
from slowfleet.scaling.staging import materialize

MIN_SIMILARITY = Fraction(3, 4)


def find_similar_shapes(
    events: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return every pair of shapes across the fleet with a Jaccard similarity of at least `threshold`."""
    shapes = _with_features(
        get_valid_events(events).select("query_id", "fingerprint").distinct()
    )
    members, edges = _find_similar_shape_sets(shapes, threshold)
    for side in "ab":
        class_members = members.selectExpr(
            f"id AS id_{side}", f"class_id AS class_{side}"
        )
        edges = lookup_join(edges, class_members, [f"class_{side}"])
    return edges.filter("class_a != class_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS query_id_a",
        "greatest(id_a, id_b) AS query_id_b",
        "similarity",
    )


def group_into_families(
    events: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Assign each shape to a family (a connected component of the similarity graph), with the family's total time.

    Edges connect equivalence classes of shapes, so a statement run against thousands of sharded
    tables is a single node and its pairs are never enumerated.
    """
    unique_events = deduplicate_events(
        events, "query_id", "fingerprint", "query_time_us"
    )
    shapes = _with_features(
        unique_events.groupBy("query_id", "fingerprint").agg(
            F.try_sum("query_time_us").alias("time_us")
        )
    )
    members, edges = _find_similar_shape_sets(shapes, threshold)
    components = connected_components(edges.selectExpr("class_a AS a", "class_b AS b"))
    shape_components = lookup_join(
        members.selectExpr("id AS query_id", "class_id AS node"), components, ["node"]
    )
    labelled_shapes = materialize(
        shapes.join(shape_components, "query_id", "left").selectExpr(
            "query_id", "time_us", "coalesce(component, query_id) AS family"
        )
    )
    families = labelled_shapes.groupBy("family").agg(
        F.expr("min(query_id) AS family_id"),
        F.expr("count(*) AS family_size"),
        sum_partial_totals("time_us").alias("family_time_us"),
    )
    return lookup_join(labelled_shapes, families, ["family"]).select(
        "query_id", "family_id", "family_size", "family_time_us"
    )


def _with_features(shapes: DataFrame) -> DataFrame:
    words = F.regexp_replace("fingerprint", r"\W++", " ")
    bigrams = F.regexp_extract_all(words, F.lit(r"(?<!\w)(?=(\w++ \w++))"), 1)
    return materialize(
        shapes.withColumn("features", F.array_distinct(bigrams)).drop("fingerprint")
    )


def _find_similar_shape_sets(shapes: DataFrame, threshold: Fraction) -> SimilarSets:
    return find_similar_sets(shapes.selectExpr("query_id AS id", "features"), threshold)
