"""Validation, deduplication and fingerprinting of slow query events."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.functions.statements import (
    mask_literals,
    fingerprint,
    extract_tables,
    query_id,
)
from slowfleet.scaling.groups import groups_fit_in_task
from slowfleet.scaling.staging import mark_materialized, repartition_if_small, stage

IS_VALID_SQL = "parse_error IS NULL AND sql_text IS NOT NULL AND ts IS NOT NULL AND query_time_us >= 0"
SHAPE_KEYS = ["collection_id", "query_id"]
TABLE_KEYS = ["collection_id", "db", "table_name"]
STATEMENT_KEYS = ["source", "sample_no"]


class StagedStatements(NamedTuple):
    """Staged statements, split into per-event ids and measures and per-shape text columns."""

    events: DataFrame
    shapes: DataFrame


def with_shape(statements: DataFrame) -> DataFrame:
    """Add `blanked_text`, `fingerprint` and `query_id` to rows that have `sql_text`.

    All three are non-nullable, which keeps Spark from inferring null filters that would evaluate
    the regexes a second time below a join.
    """
    return (
        statements.withColumn(
            "blanked_text", mask_literals(F.coalesce("sql_text", F.lit("")))
        )
        .withColumn("fingerprint", fingerprint(F.col("blanked_text")))
        .withColumn("query_id", query_id(F.col("fingerprint")))
    )


def referenced_tables() -> Column:
    """Return the tables referenced by a `with_shape` row, resolving unqualified names against its `db`."""
    return extract_tables(F.col("blanked_text"), F.col("db"))


def get_valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events with their shape. Duplicates may remain, so use this where they don't affect results."""
    return with_shape(repartition_if_small(events.filter(IS_VALID_SQL), "event_id"))


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated valid events with `event_id`, `collection_id` and the given columns or expressions.

    Deduplication runs after the projection, so raw SQL text is shuffled only if it is selected.
    Streaming queries keep every id in state, since a duplicate can arrive arbitrarily late.
    """
    projected = get_valid_events(events).select("event_id", "collection_id", *columns)
    return (
        projected.dropDuplicates(["event_id"])
        if events.isStreaming
        else projected.distinct()
    )


def union_events_and_records(
    events: DataFrame | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Union valid events and valid numbered log records, adding their shape and `STATEMENT_KEYS`."""
    columns = [
        "collection_id",
        "ts",
        "db",
        "query_time_us",
        "lock_time_us",
        "rows_sent",
        "rows_examined",
        "sql_text",
    ]
    sources = []
    if events is not None:
        valid_events = repartition_if_small(events.filter(IS_VALID_SQL), "event_id")
        sources.append(
            valid_events.selectExpr(
                *columns, "'event' AS source", "event_id AS sample_no"
            )
        )
    if records is not None:
        sources.append(
            records.filter("valid").selectExpr(
                *columns, "'log' AS source", "record_no AS sample_no"
            )
        )
    return with_shape(reduce(DataFrame.unionByName, sources))


def stage_by_shape(
    statements: DataFrame,
    event_columns: Sequence[str],
    shape_columns: Sequence[str] = ("fingerprint",),
) -> StagedStatements:
    """Deduplicate and stage `with_shape` rows, computing fingerprints once. `event_columns` must include an id.

    Each row is split into one with its `event_columns` and one with its `shape_columns`. A single `distinct`
    then removes duplicate events and reduces the text columns to one row per shape before the shuffle.
    """
    is_event = F.col("is_event")
    split_rows = statements.withColumn(
        "is_event", F.explode(F.lit([True, False]))
    ).select(
        *SHAPE_KEYS,
        is_event,
        *[F.when(is_event, F.col(name)).alias(name) for name in event_columns],
        *[F.when(~is_event, F.col(name)).alias(name) for name in shape_columns],
    )
    staged = stage(split_rows.distinct())
    events = mark_materialized(
        staged.filter(is_event).select(*SHAPE_KEYS, *event_columns)
    )
    return StagedStatements(
        events, staged.filter(~is_event).select(*SHAPE_KEYS, *shape_columns)
    )


def collections_fit_in_task(df: DataFrame) -> bool:
    """Return whether each collection fits in one task, which implies that every group within a collection does."""
    return groups_fit_in_task(df, ["collection_id"])
