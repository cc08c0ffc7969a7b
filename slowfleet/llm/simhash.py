"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

Documents are linked when their fingerprints are within a small Hamming distance (see
`popcount_join`), and each connected component forms a group. Null text is treated as empty; texts
with no words have fingerprint zero and are matched normally. Null ids sort last, and identical rows
count as duplicates of each other.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.batches import chunk_slices, use_small_batches
from slowfleet.llm.bloom import bloom_filter_join
from slowfleet.llm.documents import (
    KEY,
    key_columns,
    lower_ascii,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from slowfleet.llm.popcount_join import find_spanning_edges
from slowfleet.scaling.expressions import with_pushdown_barrier
from slowfleet.scaling.graphs import connected_components
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.staging import repartition_if_small, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASHES_PER_STEP = 1 << 18
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (*KEY, fingerprint) for every row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42),
    including duplicates. Only A-Z is lowercased, and a text shorter than `shingle_words` words
    forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    words = with_pushdown_barrier(
        F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.array_join(F.slice("words", start, shingle_words), " ")
        ),
    )
    fingerprint = F.arrow_udf(_majority_bits, "bigint")(
        F.when(F.size("words") > 0, hashes).otherwise(F.array())
    )
    tokenized = repartition_if_small(docs.select("doc_id", "text")).select(
        *key_columns(), words.alias("words")
    )
    return tokenized.select(*KEY, fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (*KEY, fingerprint, component_id, group_size, representative) for every row.

    `component_id` is the smallest id in the group, and `representative` flags the document with that id.
    """
    with use_small_batches(docs.sparkSession):
        fingerprints = stage(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_representative_sort_key()).alias("first"), F.count("*").alias("size")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    labelled = lookup_join(
        distinct_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("group_size")
    )
    groups_by_fingerprint = lookup_join(
        labelled.select("fingerprint", "component"), groups, ["component"]
    )
    return lookup_join(fingerprints, groups_by_fingerprint, ["fingerprint"]).select(
        *KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (_representative_sort_key() == F.col("first")).alias("representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    duplicates = stage(
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
            "group_size > 1"
        )
    )
    packed_docs = pack_documents(docs)
    singletons = bloom_filter_join(
        packed_docs, duplicates.select(*KEY), KEY, "left_anti"
    )
    representatives = bloom_filter_join(
        packed_docs, duplicates.filter("representative").select(*KEY), KEY, "left_semi"
    )
    return unpack_documents(singletons.unionByName(representatives.dropDuplicates(KEY)))


def _representative_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each document's hashes, using one histogram per byte position."""
    hash_counts = pc.list_value_length(hashes).to_numpy()
    result = np.zeros((len(hashes), 8), np.uint8)
    for chunk in chunk_slices(hash_counts + 256, HASHES_PER_STEP):
        sizes = hash_counts[chunk]
        hash_bytes = hashes[chunk].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
        for byte_index in range(8):
            histograms = np.bincount(
                bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(sizes)
            ).reshape(-1, 256)
            result[chunk, byte_index] = np.packbits(
                2 * (histograms @ BYTE_TO_BITS) > sizes[:, None]
            )
    return pa.array(result.view(np.int64).ravel())


register_pickle_by_value(__name__)
