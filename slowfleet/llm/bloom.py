"""Blocked Bloom filters stored as tables of 64-bit words, built and probed using only DataFrame operations.

All bits for a key fall in one word, so a probe is a single equi-join. All-zero words are not stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import stage

# Together these give a false positive rate of about 1%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
# At this load the false positive rate reaches 50%, and the filter is no longer worth probing.
MAX_KEYS_PER_WORD = 32
# 32 MiB of word indices and words.
MAX_BROADCAST_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` words over the `keys` columns. `stored` is an upper bound on the rows in `words`."""

    keys: Sequence[str]
    size: int
    words: DataFrame
    stored: int

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str], size: int) -> "BloomFilter":
        """Build a filter containing every key of a materialized DataFrame."""
        words = df.groupBy(_word(keys, size).alias("_word")).agg(
            F.bit_or(_bit_mask(keys)).alias("_bits")
        )
        return cls(keys, size, words, stored=size)

    @classmethod
    def of_repeated_keys(cls, df: DataFrame, keys: Sequence[str]) -> "BloomFilter":
        """Build a filter from the bits set more than once, so that it contains every duplicate key."""
        size = df.count() // KEYS_PER_WORD + 1
        key_bits = df.select(
            _word(keys, size).alias("_word"),
            F.explode(F.array_distinct(F.array(_bits(keys)))),
        )
        repeated_bits = key_bits.groupBy("_word", "col").count().filter("count > 1")
        words = stage(
            repeated_bits.groupBy("_word").agg(F.bit_or("col").alias("_bits"))
        )
        return cls(keys, size, words, stored=words.count())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast. Otherwise, probing shuffles the rows by word index."""
        return self.stored <= MAX_BROADCAST_WORDS

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key might be in the filter, and the rows whose key definitely is not."""
        keyed = df.withColumn("_word", _word(self.keys, self.size))
        if self.fits_broadcast:
            probed = keyed.join(F.broadcast(self.words), "_word", "left")
        else:
            probed = lookup_join(keyed, self.words, ["_word"], "left")
        might_contain = (
            F.col("_bits")
            .bitwiseAND(_bit_mask(self.keys))
            .eqNullSafe(_bit_mask(self.keys))
        )
        return probed.filter(might_contain).drop("_word", "_bits"), probed.filter(
            ~might_contain
        ).drop("_word", "_bits")


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a selective, materialized lookup table, using a Bloom filter to avoid shuffling unmatched rows.

    The filter size is capped at the broadcast limit. If there are too many keys for that size, use a regular join.
    """
    n_keys = lookup_df.count()
    if n_keys > MAX_KEYS_PER_WORD * MAX_BROADCAST_WORDS:
        return lookup_join(df, lookup_df, keys, how)
    size = min(n_keys // KEYS_PER_WORD + 1, MAX_BROADCAST_WORDS)
    candidates, unmatched = BloomFilter.of_keys(lookup_df, keys, size).split(df)
    joined = lookup_join(candidates, lookup_df, keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _word(keys: Sequence[str], size: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(size))


def _bits(keys: Sequence[str]) -> list[Column]:
    """Return the key's single-bit masks.

    A shift uses only the low six bits of its distance, so each mask uses a separate six-bit slice of a second hash.
    """
    second_hash = f"xxhash64('bits', {', '.join(keys)})"
    return [
        F.expr(f"shiftleft(1L, int(shiftright({second_hash}, {6 * index}) & 63))")
        for index in range(BITS_PER_KEY)
    ]


def _bit_mask(keys: Sequence[str]) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _bits(keys))
