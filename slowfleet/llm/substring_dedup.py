"""Exact substring deduplication that removes long repeated byte strings using sharded suffix arrays.

A corpus-wide suffix array is too large for one task, and arbitrary sharding misses duplicates that
span shards. The data is therefore sharded by content, so identical windows are always co-located:

1. Assign each window an anchor (see `anchors`). A window with a unique anchor cannot be a duplicate.
2. Assign each repeated anchor to a bucket (the `home` column) based on one of its occurrences.
   Extract consecutive windows in the same bucket as a passage, and deduplicate identical passages
   into one row with a copy count.
3. Pack buckets into shards. Each shard's suffix array and longest common prefix (LCP) array identify
   repeated windows byte for byte, so anchor collisions affect only performance.

An anchor with too much text for one bucket is skewed. Its passages are processed recursively with
longer, more selective anchors, up to the full window length.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowfleet.llm.anchors import AnchorRuns, find_anchor_runs
from slowfleet.llm.batches import (
    byte_sizes,
    flatten_bytes,
    chunk_slices,
    rebatch_by_group,
)
from slowfleet.llm.bloom import bloom_filter_join
from slowfleet.llm.documents import (
    KEY,
    key_columns,
    pack_documents,
    text_or_empty,
    unpack_documents,
)
from slowfleet.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.staging import repartition_if_small, stage

# A bucket covers a range of one text with about 60 anchors, each contributing at most SKEW_THRESHOLD_BYTES.
ANCHORS_PER_BUCKET = 60
SKEW_THRESHOLD_BYTES = 32 * 1024
SHARD_BYTES = 512 * 1024
BYTES_PER_STEP = 4 * 1024 * 1024

PASSAGE_KEY = ["passage_id", "passage_hash"]
RUNS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, windows bigint, anchor bigint, copies bigint"
PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, copies bigint, offset bigint, home bigint, data binary, "
    "passage_id bigint, passage_hash bigint"
)
RANGES_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, crowded_bytes: int = SKEW_THRESHOLD_BYTES
) -> DataFrame:
    """Remove all substrings of at least `min_bytes` bytes that occur more than once in the corpus.

    Every occurrence is removed, including the first, and matches never cross document boundaries.
    Returns every row with `n_bytes`, its maximal `removed_spans` (start, end) in UTF-8 bytes, and
    the remaining content as `kept_bytes` and `kept_text`. Characters split by a span are omitted
    from `kept_text`. Null text is treated as empty. Repeated rows count as duplicates regardless of
    their ids. `crowded_bytes` is the skew threshold; it limits shard size and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        *key_columns(),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    anchor_lengths = sorted(
        {min_bytes // 3 + 1, min_bytes - min_bytes // 12, min_bytes}
    )
    repeated_spans = stage(
        _find_repeated_spans(
            repartition_if_small(texts), min_bytes, anchor_lengths, crowded_bytes
        )
    )
    docs_with_spans = bloom_filter_join(
        pack_documents(docs), repeated_spans, KEY, "left"
    )

    data = text_or_empty("row.text").cast("binary")
    spans = F.coalesce("spans", F.array())
    kept_bytes = F.arrow_udf(_remove_spans, "binary")(data, spans)
    kept_text = F.arrow_udf(_decode_valid_utf8, "string")(kept_bytes)
    n_bytes = F.length(data).cast("bigint")
    return unpack_documents(
        docs_with_spans,
        n_bytes=n_bytes,
        removed_spans=spans,
        kept_bytes=kept_bytes,
        kept_text=kept_text,
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], crowded_bytes: int
) -> DataFrame:
    """Given texts (*KEY, data, copies), return (*KEY, spans) with the maximal byte spans of repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths
    passages = stage(
        _extract_candidate_passages(
            texts, length, anchor_length, crowded_bytes if remaining_lengths else None
        )
    )
    distinct_passages = passages.groupBy(*PASSAGE_KEY, "home", "data").agg(
        F.sum("copies").alias("copies")
    )
    passage_texts = distinct_passages.withColumnsRenamed(dict(zip(PASSAGE_KEY, KEY)))
    ranges = (
        passage_texts.filter("home IS NOT NULL")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(partial(_search_shards, length=length), RANGES_SCHEMA)
    )
    if remaining_lengths and passages.filter("home IS NULL").count():
        skewed_texts = stage(passage_texts.filter("home IS NULL").drop("home"))
        skewed_spans = _find_repeated_spans(
            skewed_texts, length, remaining_lengths, crowded_bytes
        )
        ranges = ranges.unionByName(skewed_spans.select(*KEY, F.inline("spans")))
    passage_ranges = lookup_join(
        passages, ranges.withColumnsRenamed(dict(zip(KEY, PASSAGE_KEY))), PASSAGE_KEY
    )
    return _merge_ranges(
        passage_ranges.selectExpr(
            *KEY, "offset + start AS start", "offset + end AS end"
        )
    )


def _extract_candidate_passages(
    texts: DataFrame, length: int, anchor_length: int, crowded_bytes: int | None
) -> DataFrame:
    """Extract the windows whose anchor occurs more than once. Skewed anchors get a null bucket (`home`)."""
    runs = stage(
        texts.mapInArrow(
            partial(_find_runs, length=length, anchor_length=anchor_length), RUNS_SCHEMA
        )
    )
    mean_run_length = (length - anchor_length + 2) // 2
    bucket = F.min(
        F.xxhash64(*KEY, F.expr(f"start DIV {ANCHORS_PER_BUCKET * mean_run_length}"))
    )
    if crowded_bytes is not None:
        bucket = F.when(F.sum(F.col("windows") + length) <= crowded_bytes, bucket)
    anchors = runs.groupBy("anchor").agg(
        F.sum("copies").alias("copies"), bucket.alias("home")
    )
    candidate_runs = bloom_filter_join(
        runs, stage(anchors.filter("copies > 1").drop("copies")), ["anchor"]
    )
    runs_by_doc = candidate_runs.groupBy(*KEY).agg(
        F.expr("sort_array(collect_set(struct(start, windows, home))) AS runs")
    )
    return bloom_filter_join(texts, stage(runs_by_doc), KEY).mapInArrow(
        partial(_extract_passage_batches, length=length), PASSAGES_SCHEMA
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges.

    Starts and ends are sorted independently; a gap occurs wherever an end precedes the next start.
    """
    return (
        ranges.groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
        .selectExpr(
            *KEY, "sort_array(ranges.start) AS starts", "sort_array(ranges.end) AS ends"
        )
        .withColumn(
            "opening",
            F.expr(
                "filter(starts, (start, at) -> at = 0 OR start > get(ends, at - 1))"
            ),
        )
        .withColumn(
            "closing",
            F.expr(
                "filter(ends, (end, at) -> at = size(ends) - 1 OR end < get(starts, at + 1))"
            ),
        )
        .selectExpr(
            *KEY,
            "zip_with(opening, closing, (a, b) -> named_struct('start', a, 'end', b)) AS spans",
        )
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(byte_sizes(batch["data"]), BYTES_PER_STEP):
            texts = batch[chunk]
            if run_chunks := list(
                find_anchor_runs(*flatten_bytes(texts["data"]), length, anchor_length)
            ):
                runs = AnchorRuns(*map(np.concatenate, zip(*run_chunks)))
                copies = texts["copies"].to_numpy()[runs.text] + runs.periodic
                columns = [
                    *texts.select(KEY).take(runs.text).columns,
                    runs.start,
                    runs.windows,
                    runs.anchor,
                    copies,
                ]
                yield pa.record_batch(
                    columns, [*KEY, "start", "windows", "anchor", "copies"]
                )


def _extract_passage_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(byte_sizes(batch["data"]), BYTES_PER_STEP):
            yield _extract_passages(batch[chunk], length)


def _extract_passages(texts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge adjacent runs in the same bucket into passages. Skewed runs stay separate so they deduplicate better."""
    data, offsets = flatten_bytes(texts["data"])
    row_indices = pc.list_parent_indices(texts["runs"]).to_numpy()
    run_starts, window_counts, buckets = texts["runs"].flatten().flatten()
    starts = offsets[row_indices] + run_starts.to_numpy()
    ends = starts + window_counts.to_numpy()
    same_bucket = (
        pc.equal(buckets[1:], buckets[:-1])
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_boundary = (
        ~same_bucket | (starts[1:] != ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    )
    first = np.flatnonzero(np.insert(is_boundary, 0, True))
    last = np.flatnonzero(np.append(is_boundary, True))

    passages = [
        data[start : end + length - 1].tobytes()
        for start, end in zip(starts[first], ends[last])
    ]
    digests = np.frombuffer(
        b"".join(blake2b(passage, digest_size=16).digest() for passage in passages),
        np.int64,
    )
    source_rows = texts.select([*KEY, "copies"]).take(row_indices[first])
    columns = [
        starts[first] - offsets[row_indices[first]],
        buckets.take(first),
        passages,
        digests[::2],
        digests[1::2],
    ]
    return pa.record_batch(
        [*source_rows.columns, *columns],
        [*source_rows.column_names, "offset", "home", "data", *PASSAGE_KEY],
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(
        batches, "home", lambda batch: byte_sizes(batch["data"]), SHARD_BYTES
    ):
        data, offsets = flatten_bytes(shard["data"])
        # Reserve symbol 1 as the passage terminator and 0 as the end-of-shard sentinel.
        text = np.append(
            np.insert(data.astype(np.int16) + 2, offsets[1:], 1), np.int16(0)
        )
        predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
        is_repeated = lcp >= length
        is_repeated[predecessors[is_repeated]] = True

        offsets = offsets + np.arange(len(offsets))
        sizes = np.diff(offsets)
        has_copies = np.repeat(shard["copies"].to_numpy() > 1, sizes)
        in_bounds = np.arange(offsets[-1]) + length < np.repeat(offsets[1:], sizes)
        boundaries = np.flatnonzero(
            np.diff((is_repeated[:-1] | has_copies) & in_bounds, prepend=False)
        )
        row_indices = np.searchsorted(offsets, boundaries[::2], side="right") - 1
        starts = boundaries[::2] - offsets[row_indices]
        ends = boundaries[1::2] - offsets[row_indices] + length - 1
        yield pa.record_batch(
            [*shard.select(KEY).take(row_indices).columns, starts, ends],
            [*KEY, "start", "end"],
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in row_spans for offset in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    return pa.array(
        (
            strip_spans(data.as_py(), row_spans.as_py())
            for data, row_spans in zip(texts, spans)
        ),
        pa.binary(),
    )


def _decode_valid_utf8(texts: pa.Array) -> pa.Array:
    return pa.array(
        (data.as_py().decode(errors="ignore") for data in texts), pa.string()
    )


register_pickle_by_value(__name__)
