"""Line-level deduplication that removes repeated line sequences, such as boilerplate and copied passages.

Each sliding window of consecutive lines is hashed. The first occurrence of a window in the corpus
is kept, and all lines covered by later occurrences are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.bloom import bloom_filter_join
from slowfleet.llm.documents import (
    KEY,
    key_columns,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from slowfleet.scaling.staging import stage

# Use two 64-bit hashes, since a single hash would produce collisions on a large corpus.
WINDOW_KEY = ["hash_a", "hash_b"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return every document with its cleaned `text`, `n_lines`, `n_removed_lines` and `removed_spans`.

    Lines are split on line feeds and compared exactly. All-blank windows never count as duplicates,
    and texts shorter than one window are unchanged. Occurrences are ordered by `doc_id` (nulls
    first) and line number, so duplicates within a document are removed too. Different texts with
    the same id are ordered by hash; rows with the same id and text are treated as one document and
    get the same result. Null text stays null and, like empty text, has zero lines. Spans are
    maximal (start, end) ranges of removed lines, zero-based and end-exclusive.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    windows = _hash_line_windows(docs, window_lines)
    position = F.struct(*KEY, "line")
    occurrences = windows.groupBy(*WINDOW_KEY).agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    repeated_windows = stage(occurrences.filter("count > 1").drop("count"))
    duplicates = bloom_filter_join(windows, repeated_windows, WINDOW_KEY).filter(
        position != F.col("first")
    )
    duplicate_starts = duplicates.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("line")).alias("starts")
    )
    removal_spans = stage(
        duplicate_starts.select(
            *KEY, _merge_spans(F.col("starts"), window_lines).alias("spans")
        )
    )

    docs_with_spans = bloom_filter_join(
        pack_documents(docs), removal_spans, KEY, "left"
    ).withColumns(
        {
            "lines": _split_lines(text_or_empty("row.text")),
            "spans": F.coalesce("spans", F.array()),
        }
    )
    return unpack_documents(
        docs_with_spans,
        text=F.when(
            F.size("spans") > 0, _remove_spans(F.col("lines"), F.col("spans"))
        ).otherwise(F.col("row.text")),
        n_lines=F.size("lines"),
        n_removed_lines=F.aggregate(
            "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
        ),
        removed_spans=F.col("spans"),
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row (*KEY, line, *WINDOW_KEY) per non-blank window."""
    doc_lines = docs.select(
        *key_columns(), _split_lines(text_or_empty()).alias("lines")
    )
    starts = F.when(
        F.size("lines") >= window_lines,
        F.sequence(F.lit(0), F.size("lines") - window_lines),
    )
    window_text = F.array_join(F.slice("lines", F.col("line") + 1, window_lines), "\n")
    return (
        doc_lines.withColumn("line", F.explode(starts))
        .withColumn("window", window_text)
        .filter(F.col("window").rlike(r"\S"))
        .selectExpr(
            *KEY,
            "line",
            "xxhash64(window) AS hash_a",
            "xxhash64('b', window) AS hash_b"
        )
    )


def _merge_spans(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into spans. `starts` must be sorted."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(
            start - F.get(starts, i - 1) > window_lines, F.lit(True)
        ),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(
            F.get(starts, i + 1) - start > window_lines, F.lit(True)
        ),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by `spans` and join the remaining lines."""
    keep_starts = F.array_prepend(spans["end"], 0)
    keep_ends = F.array_append(spans["start"], F.size(lines))
    segments = F.zip_with(
        keep_starts,
        keep_ends,
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return F.array_join(F.flatten(segments), "\n")
