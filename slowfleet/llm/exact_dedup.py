"""Exact deduplication using a two-pass Bloom filter.

The first pass counts how often the text digests set each Bloom filter bit, and keeps the bits set
more than once. The second pass probes that filter. Rows that miss are guaranteed to be unique and
bypass the shuffle; only the remaining duplicate candidates are shuffled and grouped.

Texts are duplicates if they are identical after lowercasing A-Z; null text is treated as empty.
Exactly one row is kept per group: the one with the largest `doc_id`, with null ids sorting lowest.
Identical rows also count as duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.bloom import BloomFilter
from slowfleet.llm.documents import (
    lower_ascii,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from slowfleet.scaling.expressions import with_pushdown_barrier
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import stage


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row, scanning the texts only once."""
    row_id = F.monotonically_increasing_id().alias("row")
    digests = stage(docs.select("doc_id", _text_digest("text").alias("digest"), row_id))
    candidates, unique = BloomFilter.of_repeated_keys(digests, ["digest"]).split(
        digests
    )
    row_key = F.struct("doc_id", "row")
    groups = candidates.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keeper": row_key, "group_size": F.lit(1).cast("bigint")}
    )
    return (
        lookup_join(candidates, groups, ["digest"])
        .unionByName(singletons)
        .selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "row = keeper.row AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    hashed = pack_documents(docs).withColumn(
        "digest", with_pushdown_barrier(_text_digest("row.text"))
    )
    candidates, unique = BloomFilter.of_repeated_keys(
        stage(hashed.select("digest")), ["digest"]
    ).split(hashed)
    deduplicated = candidates.groupBy("digest").agg(
        F.max_by("row", F.struct("doc_id", "text_hash")).alias("row")
    )
    return unpack_documents(
        unique.select("row").unionByName(deduplicated.select("row"))
    )


def _text_digest(text_column: str) -> Column:
    return F.unhex(F.sha2(lower_ascii(text_or_empty(text_column)), 256))
