"""Read tables from a fleet's export folder."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from slowfleet.filesystem import is_folder, list_names, get_size_and_mtime
from slowfleet.sinks.store import Table, read_table
from slowfleet.sources.folders import read_plan_folders
from slowfleet.sources.schemas import SCHEMAS

# Reader options by format, in order of preference. CSV uses \N for null, matching MySQL dumps.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\\N",
    },
}
# Tables maintained by the import jobs, keyed by the name of the export they are unioned with.
IMPORTED_TABLES = {
    "slow_events": Table(
        "slow_events",
        f"{SCHEMAS['slow_events']}, record_no bigint",
        ("collection_id", "record_no"),
    ),
    "table_definitions": Table(
        "table_definitions",
        f"{SCHEMAS['table_definitions']}, packed_at timestamp_ntz",
        ("collection_id",),
    ),
    "cost_rows": Table(
        "cost_rows",
        f"{SCHEMAS['cost_rows']}, packed_at timestamp_ntz",
        ("collection_id",),
    ),
}


class Exports:
    """Reader for `<table>.parquet`, `.orc`, `.json` or `.csv` exports (file or folder), using declared schemas.

    A `<table>` folder is unioned with the export, or read alone if there is no export. It contains either
    raw files (`plan_files/collection_id=<n>/`) or rows written by an import job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def table(self, name: str) -> DataFrame:
        """Read the current files of an exported table, given its name in `SCHEMAS`."""
        dfs = [
            self.spark.read.load(
                f"{self.folder}/{name}.{file_format}",
                file_format,
                SCHEMAS[name],
                **FORMAT_OPTIONS[file_format],
            )
            for file_format in self._formats(name)[:1]
        ]
        if name == "plan_files" and name in self._entries:
            dfs.append(read_plan_folders(self.spark, f"{self.folder}/{name}"))
        if name in IMPORTED_TABLES and name in self._entries:
            dfs.append(
                read_table(self.spark, self.folder, IMPORTED_TABLES[name]).drop(
                    "record_no", "packed_at"
                )
            )
        if not dfs:
            raise FileNotFoundError(
                f"{self.folder} has no export of {name} as {', '.join(FORMAT_OPTIONS)}"
            )
        return reduce(DataFrame.unionByName, dfs)

    def inbox(self, name: str) -> tuple[str, str] | None:
        """Return (path, format) if the table is a single folder usable as a streaming file source, else None."""
        for file_format in self._formats(name)[:1]:
            if name not in self._entries and is_folder(
                self.spark, f"{self.folder}/{name}.{file_format}"
            ):
                return f"{self.folder}/{name}.{file_format}", file_format
        return None

    def version(self, name: str) -> str:
        """Return a version string, based on size and modification time, that changes with the table's files."""
        stems = (name, "_commits") if name in self._entries else (name,)
        entries = [entry for entry in self._entries if entry.partition(".")[0] in stems]
        return "-".join(
            "{}-{}".format(*get_size_and_mtime(self.spark, f"{self.folder}/{entry}"))
            for entry in entries
        )

    def _formats(self, name: str) -> list[str]:
        return [
            file_format
            for file_format in FORMAT_OPTIONS
            if f"{name}.{file_format}" in self._entries
        ]

    @cached_property
    def _entries(self) -> list[str]:
        return list_names(self.spark, self.folder)
