"""Format conversations as training text with a loss mask and a list of attachments (see `chat_template`)."""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from slowfleet.llm.chat_template import (
    ConversationFlattener,
    TokenCosts,
    as_part,
    parse_turns,
    unescape,
)
from slowfleet.llm.documents import text_or_empty
from slowfleet.scaling.groups import groups_fit_in_task
from slowfleet.scaling.python_tasks import OUTPUT_BATCH_ROWS, register_pickle_by_value
from slowfleet.scaling.running import with_running_aggregates, sum_before

SEGMENT_BYTES = 4 * 1024 * 1024
# Estimated size of a turn or part, excluding its text.
OVERHEAD_BYTES = 64

SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
FORMATTED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct(SPAN_FIELDS)),
        "attachments": pa.list_(
            pa.struct(
                {
                    "type": pa.string(),
                    "uri": pa.string(),
                    **SPAN_FIELDS,
                    "tokens": pa.int64(),
                }
            )
        ),
        "attachment_tokens": pa.int64(),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "attachment_tokens": pa.int64(),
    }
)


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"))
    )


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    trained_role: str = "assistant",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Format (conv_id, turn, role, parts) rows as (conv_id, segment, whole, *FORMATTED_TYPE).

    A part is a struct with `type` and `text`, and optionally `uri`, `width`, `height`, `seconds`
    and `pages`. The loss mask covers only the text of `trained_role`.

    A conversation flagged as `whole` occupies one row. Conversations of `segment_bytes` or more are
    split at turn boundaries to limit each task to about that size. Concatenating the segments in order
    gives the full text. Offsets and placeholder numbers are relative to each segment.

    Every row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then by role
    and parts. Null roles, texts and parts are treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array())
    part_bytes = F.transform(
        parts,
        lambda part: F.coalesce(F.octet_length(part["text"]), F.lit(0))
        + OVERHEAD_BYTES,
    )
    size = F.aggregate(
        part_bytes, F.lit(OVERHEAD_BYTES).cast("bigint"), lambda acc, x: acc + x
    )
    df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        parts.alias("parts"),
        size.alias("size"),
    )
    order_by = [F.asc_nulls_last("turn"), "role", "parts"]
    aggs = {"before": sum_before(F.col("size"))}
    with_offsets = with_running_aggregates(
        df, ["conv_id"], order_by, aggs, fits=groups_fit_in_task(turns, ["conv_id"])
    )
    segments = with_offsets.groupBy(
        "conv_id", F.expr(f"before DIV {segment_bytes}").alias("segment")
    ).agg(
        (F.max(F.col("before") + F.col("size")) < segment_bytes).alias("whole"),
        F.sort_array(F.collect_list(F.struct("before", "role", "parts"))).alias(
            "turns"
        ),
    )
    formatted = segments.withColumn(
        "formatted", _flatten_turns(F.col("turns"), costs, trained_role)
    )
    return formatted.select("conv_id", "segment", "whole", "formatted.*")


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return one `AUDIT_SCHEMA` row each, for reconciliation with the source.

    `turns_sha256` hashes each turn's role and text, each followed by a line feed. The loss columns
    describe the unescaped text covered by the loss mask. Digests must be computed sequentially, so a
    long conversation's segments stream through a single task, one batch at a time.
    """
    df = formatted.withColumn("conv_id", F.col("conv_id").cast("bigint"))
    segmented = (
        df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    schema = from_arrow_schema(AUDIT_SCHEMA)
    whole_audit, segmented_audit = (
        part.mapInArrow(_audit_batches, schema)
        for part in (df.where("whole"), segmented)
    )
    return whole_audit.unionByName(segmented_audit)


def _flatten_turns(turns: Column, costs: TokenCosts, trained_role: str) -> Column:
    def flatten_segment(segment: pa.ListScalar) -> tuple:
        visitor = ConversationFlattener(costs, trained_role)
        for turn in segment.as_py():
            visitor.visit_turn(turn["role"], map(as_part, turn["parts"]))
        tokens = sum(attachment["tokens"] for attachment in visitor.attachments)
        return "".join(visitor.pieces), visitor.loss_spans, visitor.attachments, tokens

    def flatten(segments: pa.Array) -> pa.Array:
        return pa.array(map(flatten_segment, segments), FORMATTED_TYPE)

    return F.arrow_udf(flatten, from_arrow_type(FORMATTED_TYPE))(turns)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    audits = itertools.starmap(
        _audit_conversation, itertools.groupby(segments, key=itemgetter("conv_id"))
    )
    for audit_rows in itertools.batched(audits, OUTPUT_BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(list(audit_rows), AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, segments: Iterator[dict]) -> dict:
    totals = dict.fromkeys(
        [
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_attachments",
            "attachment_tokens",
        ],
        0,
    )
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for segment in segments:
        text = segment["text"]
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
        totals["n_attachments"] += len(segment["attachments"])
        totals["attachment_tokens"] += segment["attachment_tokens"]
    digests = {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
    return {"conv_id": conv_id, **digests, **totals}


register_pickle_by_value(__name__)
