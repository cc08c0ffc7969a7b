"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Sliding windows (n-grams) of each document's template are hash-joined to those of the benchmark.
Windows that match the same item at the same relative offset form an alignment, which binds each slot
in the item to a value in the document. An alignment is accepted only if its bindings are consistent:
a value repeated in the item always maps to the same replacement, and distinct names stay distinct.
Verbatim window matches, ignoring case and punctuation, are always accepted.

A shared preamble can appear in thousands of items and a third of all documents. To limit join
fan-out, each document is reduced to an excerpt: its windows that occur anywhere in the benchmark. Each
distinct excerpt is aligned with the items once, regardless of how many documents contain it or where.

Null or empty text in either table matches nothing. Duplicate rows get the same result, and matches
for different texts stay separate even when their ids are null or duplicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowfleet.llm.bloom import bloom_filter_join
from slowfleet.llm.documents import (
    KEY,
    key_columns,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from slowfleet.llm.templates import NAME, PLACEHOLDERS, with_template
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import repartition_if_small, stage

ITEM_KEY = ["item_id", "item_hash", "item_words"]
# Use two 64-bit hashes, since a single hash would have collisions across the excerpts of a large corpus.
EXCERPT_KEY = ["excerpt_a", "excerpt_b"]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows must cover at least `enough_words` of the item's words, or the fraction `enough_share`.
    Items shorter than a window must match in full, and items under `min_item_words` words are ignored
    as too generic. A window with fewer than `min_fixed_words` non-slot words, such as a row of numbers,
    can only match verbatim.
    """

    window_words: int = 8
    enough_words: int = 13
    enough_share: float = 0.5
    min_item_words: int = 5
    min_fixed_words: int = 3


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return (*KEY, item_id, item_words, matched_words, verbatim_words) for each matching document-item pair.

    `benchmark` must have the columns `item_id` and `text`.
    """
    doc_excerpts, matches = _match_excerpts(docs, benchmark, rules)
    return lookup_join(doc_excerpts, matches, EXCERPT_KEY).drop(*EXCERPT_KEY)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, matched_words, reparameterised) for every row.

    The last three columns describe the item with the most matched words, breaking ties by largest id.
    """
    doc_excerpts, matches = _match_excerpts(docs, benchmark, rules)
    is_reparameterised = (F.col("matched_words") > F.col("verbatim_words")).alias(
        "changed"
    )
    stats = matches.groupBy(*EXCERPT_KEY).agg(
        F.count("*").alias("n_items"),
        F.max(F.struct("matched_words", "item_id", is_reparameterised)).alias("best"),
    )
    return lookup_join(
        docs.select(*key_columns()),
        lookup_join(doc_excerpts, stats, EXCERPT_KEY),
        KEY,
        "left",
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.matched_words, 0) AS matched_words",
        "coalesce(best.changed, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    doc_excerpts, matches = _match_excerpts(docs, benchmark, rules)
    contaminated = stage(
        lookup_join(
            doc_excerpts, matches.select(*EXCERPT_KEY).distinct(), EXCERPT_KEY
        ).select(*KEY)
    )
    return unpack_documents(
        bloom_filter_join(pack_documents(docs), contaminated, KEY, "left_anti")
    )


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return (*KEY, *EXCERPT_KEY) for documents with an excerpt, and the items matched by each distinct excerpt."""
    item_windows = stage(_item_windows(benchmark, rules))
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [rules.window_words]
    window_lookup = stage(
        item_windows.groupBy("window").agg(F.max("width").alias("width"))
    )
    windows = stage(
        _with_excerpt_key(
            bloom_filter_join(
                _document_windows(repartition_if_small(docs), widths),
                window_lookup,
                ["window"],
            )
        )
    )
    doc_excerpts = windows.filter("start = 0").select(*KEY, *EXCERPT_KEY).distinct()
    return doc_excerpts, _held_items(
        lookup_join(windows.drop(*KEY).distinct(), item_windows, ["window"]), rules
    )


def _with_excerpt_key(windows: DataFrame) -> DataFrame:
    """Make `start` relative to each document's first window, and hash its set of windows into `EXCERPT_KEY`."""
    by_doc = Window.partitionBy(*KEY)
    hashes = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "start", "window", "found")).over(
            by_doc
        )
        for name in EXCERPT_KEY
    }
    return (
        windows.select(
            *KEY, "start", "window", F.expr("slice(found, 1, width) AS found")
        )
        .distinct()
        .withColumn("start", F.col("start") - F.min("start").over(by_doc))
        .withColumns(hashes)
    )


def _held_items(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Group matching windows into alignments and return the excerpt-item pairs that meet the coverage threshold."""
    positions = F.expr("sequence(item_start, item_start + width - 1)")
    bindings = F.expr(
        "transform(slots, slot -> struct(slot.kind, expected[slot.at] AS old, found[slot.at] AS new))"
    )
    alignments = hits.groupBy(
        *EXCERPT_KEY, *ITEM_KEY, (F.col("start") - F.col("item_start")).alias("shift")
    ).agg(
        _array_union_agg(positions).alias("covered"),
        _array_union_agg(F.when(F.col("found") == F.col("expected"), positions)).alias(
            "verbatim"
        ),
        _array_union_agg(bindings).alias("bindings"),
    )
    accepted = F.when(
        _bindings_are_consistent(F.col("bindings")), F.col("covered")
    ).otherwise(F.col("verbatim"))
    return (
        alignments.groupBy(*EXCERPT_KEY, *ITEM_KEY)
        .agg(
            F.size(_array_union_agg(accepted)).alias("matched_words"),
            F.size(_array_union_agg(F.col("verbatim"))).alias("verbatim_words"),
        )
        .filter(
            F.col("matched_words")
            >= F.least(
                F.lit(rules.enough_words), rules.enough_share * F.col("item_words")
            )
        )
        .drop("item_hash")
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each item's windows with their `expected` words and `slots`, keyed by verbatim and template hashes."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    indexed_pattern = F.transform(
        "pattern", lambda kind, index: F.struct(kind.alias("kind"), index.alias("at"))
    )
    has_min_fixed_words = F.col("width") - F.size("slots") >= rules.min_fixed_words
    hashes = F.array(
        F.xxhash64("expected"), F.when(has_min_fixed_words, F.xxhash64("pattern"))
    )
    return (
        with_template(items, F.col("text"))
        .withColumns({"item_hash": F.xxhash64("text"), "item_words": F.size("words")})
        .filter(F.col("item_words") >= max(rules.min_item_words, 1))
        .withColumn("width", F.least("item_words", F.lit(rules.window_words)))
        .withColumn("item_start", F.explode(F.expr("sequence(0, item_words - width)")))
        .withColumn("expected", F.expr("slice(words, item_start + 1, width)"))
        .withColumn("pattern", F.expr("slice(template, item_start + 1, width)"))
        .withColumn(
            "slots",
            F.filter(indexed_pattern, lambda word: word["kind"].isin(*PLACEHOLDERS)),
        )
        .withColumn("window", F.explode(F.array_distinct(F.array_compact(hashes))))
        .select("window", *ITEM_KEY, "item_start", "width", "expected", "slots")
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return each document's windows with their `start` and `found` words, keyed by verbatim and template hashes."""
    hashes = [
        F.xxhash64(*[F.get(column, F.col("start") + offset) for offset in range(width)])
        for width in widths
        for column in ("words", "template")
    ]
    return (
        with_template(docs.select(*key_columns(), "text"), text_or_empty())
        .select(
            *KEY,
            "words",
            "template",
            F.posexplode_outer("words").alias("start", "word")
        )
        .withColumn("window", F.explode(F.array(hashes)))
        .select(
            *KEY,
            "start",
            "window",
            F.slice("words", F.col("start") + 1, max(widths)).alias("found")
        )
    )


def _array_union_agg(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. The result size is bounded by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _bindings_are_consistent(bindings: Column) -> Column:
    """Check that distinct (kind, old, new) bindings map each old value to one new value, and names one-to-one."""
    old_values = F.array_distinct(
        F.transform(bindings, lambda binding: F.array(binding["kind"], binding["old"]))
    )
    new_names = F.filter(bindings, lambda binding: binding["kind"] == NAME)["new"]
    return (F.size(old_values) == F.size(bindings)) & (
        F.size(F.array_distinct(new_names)) == F.size(new_names)
    )
