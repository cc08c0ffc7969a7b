"""Partitioned Parquet tables with atomic commits, for jobs that must tolerate interruption at any point.

A commit writes new data directories and then a single marker file, a manifest of the directories
in each partition. Nothing is overwritten or deleted, so readers never see a partial commit and a
failed attempt leaves the previous state intact. A store supports only one writer at a time.
"""

import json
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slowfleet.filesystem import create_marker, exists, list_names, read_marker
from slowfleet.scaling.joins import lookup_join
from slowfleet.session import limit_listing_parallelism

# Tiered compaction: a partition's newest directories are merged once this many are at the same level,
# so write amplification grows only logarithmically with the number of commits.
FOLDERS_PER_MERGE = 8
# Partition expression for each supported partition column. New rows have recent IDs and dates.
PARTITION_EXPRESSIONS = {
    "collection_id": "collection_id DIV 1024",
    "event_day": "unix_date(event_day) DIV 7",
    "server_name": "pmod(xxhash64(server_name), 16)",
}


@dataclass(frozen=True)
class Table:
    """A table definition. A commit replaces all rows with a matching `replaced_by` key, or appends if no key is set."""

    name: str
    schema: str
    replaced_by: tuple[str, ...] = ()
    partitioned_by: str = "collection_id"


class TableChange(NamedTuple):
    """New `rows` for a table, and `cleared` keys whose existing rows are deleted even if no new row replaces them."""

    table: Table
    rows: DataFrame
    cleared: DataFrame | None = None


class Store:
    """A directory of tables that are updated together in atomic commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._known_commits = 0

    def is_new(self) -> bool:
        """Return whether the store has no commits yet."""
        return not self._count_commits()

    def has_committed(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return batch_id <= self._state()["batch_id"]

    def commit(self, *changes: TableChange, batch_id: int | None = None) -> None:
        """Apply all changes atomically. Only the affected partitions are written and, if needed, compacted."""
        state, commit = self._state(), self._new_commit()
        for change in changes:
            partitions = state["tables"].setdefault(change.table.name, {})
            for part in self._write(
                change.table,
                _prepare_rows_for_write(change, has_earlier_rows=bool(partitions)),
                commit,
            ):
                partitions.setdefault(part, []).append({"commit": commit, "merges": 0})
        self._save(
            state if batch_id is None else state | {"batch_id": batch_id}, commit
        )
        for change in changes:
            self._merge_folders(change.table)

    def read(self, table: Table, within: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally semi-joined to `within`, which must have the partition column."""
        partitions = self._state()["tables"].get(table.name, {})
        if within is not None and len(partitions) > 1:
            partition_values = (
                within.selectExpr(
                    f"string({PARTITION_EXPRESSIONS[table.partitioned_by]})"
                )
                .distinct()
                .collect()
            )
            partitions = {
                part: partitions[part]
                for (part,) in partition_values
                if part in partitions
            }
        if not partitions:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        return (
            self._newest_rows(table, partitions, within)
            .filter("NOT _cleared")
            .drop("_cleared", "part")
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left behind by failed commits or compaction."""
        unreferenced_paths = []
        for table_name, partitions in self._state()["tables"].items():
            table_dir = f"{self.folder}/{table_name}"
            commit_dirs = [
                f"{table_dir}/{commit}" for commit in list_names(self.spark, table_dir)
            ]
            written_paths = {
                f"{commit_dir}/{part}"
                for commit_dir in commit_dirs
                for part in list_names(self.spark, commit_dir)
                if "=" in part
            }
            unreferenced_paths += written_paths.difference(
                _get_partition_paths(table_dir, partitions)
            )
        return sorted(unreferenced_paths)

    def _newest_rows(
        self, table: Table, partitions: dict, within: DataFrame | None = None
    ) -> DataFrame:
        table_dir = f"{self.folder}/{table.name}"
        reader = self.spark.read.schema(
            f"{table.schema}, _cleared boolean, commit string, part bigint"
        )
        with limit_listing_parallelism(self.spark):
            df = reader.option("basePath", table_dir).parquet(
                *_get_partition_paths(table_dir, partitions)
            )
        if within is not None:
            df = lookup_join(df, within.distinct(), within.columns, "left_semi")
        if table.replaced_by and any(
            len(entries) > 1 for entries in partitions.values()
        ):
            latest_commits = df.groupBy(*table.replaced_by).agg(
                F.max("commit").alias("commit")
            )
            df = lookup_join(df, latest_commits, latest_commits.columns, "left_semi")
        return df.drop("commit")

    def _merge_folders(self, table: Table) -> None:
        state, commit = self._state(), self._new_commit()
        partitions = state["tables"][table.name]
        to_compact = {
            part: entries[-FOLDERS_PER_MERGE:]
            for part, entries in partitions.items()
            if len(entries) >= FOLDERS_PER_MERGE
            and entries[-FOLDERS_PER_MERGE]["merges"] <= entries[-1]["merges"]
        }
        if to_compact:
            for part in self._write(
                table, self._newest_rows(table, to_compact), commit
            ):
                partitions[part][-FOLDERS_PER_MERGE:] = [
                    {"commit": commit, "merges": to_compact[part][-1]["merges"] + 1}
                ]
            self._save(state, commit)
            self._merge_folders(table)

    def _write(self, table: Table, df: DataFrame, commit: str) -> list[str]:
        commit_dir = f"{self.folder}/{table.name}/commit={commit}"
        df.hint("rebalance", "part").write.parquet(commit_dir, partitionBy="part")
        return [
            name.removeprefix("part=")
            for name in list_names(self.spark, commit_dir)
            if name.startswith("part=")
        ]

    def _new_commit(self) -> str:
        return f"{self._count_commits() + 1:010d}_{uuid.uuid4().hex[:12]}"

    def _save(self, state: dict, commit: str) -> None:
        create_marker(
            self.spark, self._marker(int(commit.partition("_")[0])), json.dumps(state)
        )

    def _state(self) -> dict:
        if self.is_new():
            return {"batch_id": -1, "tables": {}}
        return json.loads(read_marker(self.spark, self._marker(self._known_commits)))

    def _count_commits(self) -> int:
        """Count commits by exponential search. Markers are numbered without gaps, so no directory listing is needed."""
        step = 1
        while step:
            marker_exists = exists(self.spark, self._marker(self._known_commits + step))
            if marker_exists:
                self._known_commits += step
            step = step * 2 if marker_exists else step // 2
        return self._known_commits

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Return the current rows of `table` from the store at `folder`."""
    return Store(spark, folder).read(table)


def _prepare_rows_for_write(change: TableChange, has_earlier_rows: bool) -> DataFrame:
    table, df, deleted_keys = change
    fields = StructType.fromDDL(table.schema).fields
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    df = df.selectExpr(*cast_exprs, "false AS _cleared")
    if deleted_keys is not None and has_earlier_rows:
        tombstones = deleted_keys.selectExpr(
            *table.replaced_by, "true AS _cleared"
        ).distinct()
        df = df.unionByName(tombstones, allowMissingColumns=True)
    return df.withColumn("part", F.expr(PARTITION_EXPRESSIONS[table.partitioned_by]))


def _get_partition_paths(table_dir: str, partitions: dict) -> list[str]:
    return [
        f"{table_dir}/commit={entry['commit']}/part={part}"
        for part, entries in partitions.items()
        for entry in entries
    ]
