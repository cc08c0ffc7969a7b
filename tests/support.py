"""Helpers for building test inputs and comparing results. All test servers, statements and values are synthetic."""

import hashlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slowfleet.filesystem import SHARED_MARKER
from slowfleet.operators.settings import KNOWN_SETTINGS
from slowfleet.portable_sql import portable_sql
from slowfleet.scaling.groups import MAX_GROUP_ROWS_CONF
from slowfleet.scaling.staging import SMALL_INPUT_BYTES_CONF
from slowfleet.sources.schemas import SCHEMAS
from tests import brute_force

# Just before a DST transition: in New York, clocks skip from 02:00 to 03:00 on this day.
START_TIME = datetime(2024, 3, 10, 1, 59)

# Forces small test inputs through the code paths used for very large inputs.
FORCE_SPLIT_CONF = {
    MAX_GROUP_ROWS_CONF: 3,
    SMALL_INPUT_BYTES_CONF: 0,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. `schema` is a DDL string or the name of an exported table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_exports(folder: Path, **tables: list) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def event(event_id: int, sql_text: str | None = "SELECT 1", **fields) -> dict:
    defaults = {
        "collection_id": 1,
        "ts": START_TIME,
        "shipped_at": START_TIME,
        "db": "shop",
        "query_time_us": 1_000_000,
    }
    return {**defaults, "event_id": event_id, "sql_text": sql_text, **fields}


def compute_query_id(sql_text: str) -> str:
    return hashlib.md5(brute_force.fingerprint(sql_text).encode()).hexdigest().upper()


def run(
    collection_id: int,
    server_name: str = "db-1",
    day: int = 0,
    schema_answer: str | None = None,
) -> tuple:
    return collection_id, server_name, START_TIME + timedelta(days=day), schema_answer


def make_setting_rows(collection_id: int, **settings: str | None) -> list[tuple]:
    return [
        (collection_id, name, value, START_TIME) for name, value in settings.items()
    ]


def make_complete_settings(collection_id: int, **overrides: str | None) -> list[tuple]:
    """Return rows for every known setting of a healthy MySQL 8.0 server, with the given overrides applied."""
    healthy_defaults = {
        "version": "8.0.29",
        "innodb_version": "8.0.29",
        "innodb_stats_on_metadata": "0",
    }
    return make_setting_rows(
        collection_id,
        **{**dict.fromkeys(KNOWN_SETTINGS, "1"), **healthy_defaults, **overrides},
    )


def make_log_record(
    statement: str = "SELECT 1;", seconds: str = "1.500000", use: str | None = None
) -> str:
    use_line = f"use {use};\n" if use else ""
    return (
        "# User@Host: app[app] @ web.example [192.0.2.1]\n"
        f"# Query_time: {seconds}  Lock_time: 0.000100 Rows_sent: 1  Rows_examined: 6900\n"
        f"{use_line}SET timestamp=1710037800;\n{statement}\n"
    )


def comparable(value):
    """Convert a value to a hashable form, rounding floats so that summation order does not affect equality."""
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return comparable(list(value.values()))
    return tuple(map(comparable, value)) if isinstance(value, list | tuple) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = comparable(df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark: SparkSession, column_fn, texts: list[str]) -> list:
    """Apply a column function to each text and return the results in input order."""
    result: Column = column_fn(F.col("text"))
    rows = (
        create_df(spark, "place int, text string", list(enumerate(texts)))
        .select("place", result)
        .collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row.place)]


def query_exports(input_dir: str | Path, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, input_dir: str | Path
) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    cursor = query_exports(input_dir, portable_sql(query_name))
    assert table.column_names == [column[0] for column in cursor.description]
    actual = Counter(comparable(table.to_pylist()))
    expected = Counter(comparable(cursor.fetchall()))
    extra_rows = list(actual - expected)
    missing_rows = list(expected - actual)
    assert (extra_rows[:3], missing_rows[:3]) == ([], []), (
        extra_rows[:3],
        missing_rows[:3],
    )


def write_logs(folder: Path, logs: dict[int, str]) -> str:
    for collection_id, text in logs.items():
        (folder / f"collection_id={collection_id}").mkdir(parents=True)
        (folder / f"collection_id={collection_id}" / "slow.log").write_text(text)
    return str(folder)


def read_published_files(folder: Path) -> dict[str, str]:
    """Return the contents of every file under `folder`, except marker files, keyed by relative path."""
    files = [
        path
        for path in sorted(folder.rglob("*"))
        if path.is_file() and SHARED_MARKER not in path.name
    ]
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}
