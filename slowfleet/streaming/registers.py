"""Streaming registers that keep one row per server and name: first slow occurrences, and current settings.

Selecting the minimum or maximum row is order-independent and idempotent, so these jobs need no
state beyond their store. A row may arrive before its collection is registered. The selected rows
of such collections are buffered in the store, and merged into the register when their run appears.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slowfleet.filesystem import default_private_dir
from slowfleet.operators.events import get_valid_events
from slowfleet.operators.settings import successful_reads
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.staging import materialize, new_scratch_path
from slowfleet.sinks.store import TableChange, Store, Table
from slowfleet.sources.exports import Exports
from slowfleet.streaming.runner import POLL_SECONDS, arriving, start_store_sink

SHAPE_REGISTER = Table(
    "shape_register",
    "server_name string, query_id string, fingerprint string, first_event_id bigint, collection_id bigint, "
    "first_seen timestamp_ntz, first_time_us bigint",
    replaced_by=("server_name", "query_id"),
    partitioned_by="server_name",
)
ANNOUNCEMENTS = Table(
    "announcements",
    "server_name string, query_id string, fingerprint string, collection_id bigint, first_seen timestamp_ntz",
)
CURRENT_SETTINGS = Table(
    "current_settings",
    "server_name string, name string, value string, collection_id bigint, fetched_at timestamp_ntz",
    replaced_by=("server_name", "name"),
    partitioned_by="server_name",
)


@dataclass(frozen=True)
class RegisterSpec:
    """Defines a register: `entrants` extracts candidate rows, and `best` selects one by `order` per key of `table`."""

    table: Table
    entrants: Callable[[DataFrame], DataFrame]
    best: Callable[[Column], Column]
    order: tuple[str, ...]
    announcements: Table | None = None


def _extract_shape_occurrences(events: DataFrame) -> DataFrame:
    return get_valid_events(events).selectExpr(
        "collection_id",
        "query_id",
        "fingerprint",
        "event_id AS first_event_id",
        "ts AS first_seen",
        "query_time_us AS first_time_us",
    )


FIRST_SEEN_SHAPES_SPEC = RegisterSpec(
    SHAPE_REGISTER,
    _extract_shape_occurrences,
    F.min,
    ("first_seen", "first_event_id"),
    ANNOUNCEMENTS,
)
LATEST_SETTINGS_SPEC = RegisterSpec(
    CURRENT_SETTINGS, successful_reads, F.max, ("fetched_at", "collection_id", "value")
)


class Register:
    """Maintains a `RegisterSpec`'s table in a store. `runs` returns the collections registered at call time."""

    def __init__(
        self,
        spark: SparkSession,
        spec: RegisterSpec,
        runs: Callable[[], DataFrame],
        store_dir: str,
    ):
        self.contest = spec
        self.runs = runs
        self.store = Store(spark, store_dir)
        self._waiting = Table(
            "waiting", spec.table.schema, replaced_by=("collection_id",)
        )
        self._lock = threading.Lock()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Update the register after each micro-batch, and announce each new key once."""
        return start_store_sink(
            stream, self.store, self._batch_changes, interval, self._lock
        )

    def admit_waiting(self) -> None:
        """Merge pending rows whose runs are now registered. Each batch does this too; this covers an idle stream."""
        with self._lock:
            if not (ready_rows := self._waiting_rows(self.runs())).isEmpty():
                self.store.commit(*self._changes(ready_rows))

    def _batch_changes(self, batch: DataFrame) -> list[TableChange]:
        candidates = self.contest.entrants(batch)
        collection_ids = (
            self.runs().select("collection_id").unionAll(batch.select("collection_id"))
        )
        return self._changes(
            candidates.unionByName(
                self._waiting_rows(collection_ids), allowMissingColumns=True
            )
        )

    def _waiting_rows(self, collections: DataFrame) -> DataFrame:
        pending = (
            self.store.read(self._waiting)
            .drop("server_name")
            .withColumn("has_waited", F.lit(True))
        )
        return lookup_join(
            pending,
            collections.select("collection_id").distinct(),
            ["collection_id"],
            "left_semi",
        )

    def _changes(self, candidates: DataFrame) -> list[TableChange]:
        spec = self.contest
        key_columns = self.contest.table.replaced_by
        entry = F.struct(
            *spec.order,
            *sorted(
                set(candidates.columns) - {*key_columns, *spec.order, "has_waited"}
            ),
        )
        per_collection = candidates.groupBy("collection_id", key_columns[-1]).agg(
            spec.best(entry).alias("entry"), F.bool_or("has_waited").alias("has_waited")
        )
        servers = self.runs().select("collection_id", "server_name")
        with_server = materialize(
            lookup_join(per_collection, servers, ["collection_id"], "left")
        )

        matched = with_server.filter("server_name IS NOT NULL").select(
            *key_columns, "entry"
        )
        stored = self.store.read(spec.table, within=matched.select(*key_columns))
        stored_entries = stored.select(
            *key_columns, entry.alias("entry"), entry.alias("stored")
        )
        upserts = materialize(
            matched.unionByName(stored_entries, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(
                spec.best(F.col("entry")).alias("winner"),
                spec.best(F.col("stored")).alias("stored"),
            )
            .filter("NOT winner <=> stored")
            .selectExpr(*key_columns, "winner.*", "stored IS NULL AS is_new")
        )
        unmatched = with_server.filter("server_name IS NULL").select(
            *key_columns, "entry.*"
        )
        changes = [
            TableChange(spec.table, upserts),
            TableChange(
                self._waiting, unmatched, cleared=with_server.filter("has_waited")
            ),
        ]
        if spec.announcements:
            changes.append(TableChange(spec.announcements, upserts.filter("is_new")))
        return changes


def stream_new_shapes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update and return the register of each query shape's first slow occurrence on each server."""
    return _update_register(
        Exports(spark, input_dir),
        "slow_events",
        FIRST_SEEN_SHAPES_SPEC,
        output_dir,
        interval,
    )


def stream_current_settings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update every server's current settings from the exported server variables, and return them."""
    return _update_register(
        Exports(spark, input_dir),
        "server_variables",
        LATEST_SETTINGS_SPEC,
        output_dir,
        interval,
    )


def _update_register(
    exports: Exports,
    source_table: str,
    spec: RegisterSpec,
    output_dir: str | None,
    interval: str | None,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(exports.spark, spec.table.name)
    register = Register(
        exports.spark, spec, lambda: exports.table("collection_runs"), output_dir
    )
    with arriving(
        exports, source_table, default_private_dir(output_dir), interval
    ) as stream:
        query = register.start(stream, interval)
    terminated, last_runs_version = False, None
    try:
        while not terminated:
            terminated = query.awaitTermination(POLL_SECONDS)
            if (
                runs_version := exports.version("collection_runs")
            ) != last_runs_version:
                register.admit_waiting()
                last_runs_version = runs_version
    finally:
        query.stop()
    return register.store.read(spec.table)
