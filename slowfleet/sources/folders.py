"""Raw files laid out as one `collection_id=<n>` folder per collection.

Many small files are listed and read by the tasks. Spark's own readers would index them all on one
machine, and would pass over empty files and those whose names start with `_` or `.`.
"""

import posixpath
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.filesystem import TaskFolder, is_folder
from slowfleet.functions.log_records import RECORD_MARKER
from slowfleet.functions.plan_text import PLAN_SUFFIX
from slowfleet.scaling.python_tasks import flat_map_paths, register_pickle_by_value
from slowfleet.session import limit_listing_parallelism, session_settings

BLOCK_BYTES = 64 * 1024
LOG_TASK_SETTINGS = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def list_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `collection_id` and `path` of every collection folder, including empty ones."""
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"{folder} is not a folder")
    root = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    folders = flat_map_paths(
        root, partial(_list_folders, TaskFolder(spark, folder)), "path string"
    )
    return folders.select(
        _extract_collection_id(F.concat("path", F.lit("/"))), "path"
    ).filter("collection_id IS NOT NULL")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in each collection folder as (collection_id, path, file_name)."""
    list_fn = partial(_list_files, TaskFolder(spark, folder))
    schema = "collection_id bigint, path string, file_name string"
    return flat_map_paths(list_collections(spark, folder), list_fn, schema)


def read_files(files: DataFrame, folder: str, in_blocks: bool = False) -> DataFrame:
    """Add a `content` column read from each row's `path`, relative to `folder`. Invalid UTF-8 becomes U+FFFD.

    With `in_blocks`, each file yields one row per block of complete lines, to avoid loading it all into memory.
    """
    files = files.select("path", *files.drop("path").columns)
    read_fn = partial(
        _read_blocks if in_blocks else _read_file,
        TaskFolder(files.sparkSession, folder),
    )
    return flat_map_paths(
        files, read_fn, f"{files.schema.toNullable().toDDL()}, content string"
    )


def read_plan_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `*.txt` files in each collection folder using the `plan_files` schema."""
    plans = list_files(spark, folder).filter(F.col("file_name").endswith(PLAN_SUFFIX))
    return read_files(plans, folder).selectExpr(
        "collection_id", "file_name", "content AS plan_text"
    )


def read_log_folders(
    spark: SparkSession, folder: str, name_glob: str = "*"
) -> DataFrame:
    """Read plain or compressed slow log files as (collection_id, place, text) records.

    Using the record marker as the line separator lets multiple tasks read a large file without
    splitting records or shuffling. A collection's files are ordered by name and, like rotated logs,
    are assumed to end on record boundaries. Sorting by `place` gives log order.
    """
    reader = spark.read.options(
        recursiveFileLookup="true",
        pathGlobFilter=name_glob,
        lineSep=f"\n{RECORD_MARKER}",
    )
    with limit_listing_parallelism(spark):
        raw_records = reader.load(str(folder), "text", "value string")
    raw_records = raw_records.select(
        _extract_collection_id(F.col("_metadata.file_path")),
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    ).filter("collection_id IS NOT NULL")
    return raw_records.mapInArrow(
        _flag_file_starts, f"{raw_records.schema.toDDL()}, opens_file boolean"
    ).select(
        "collection_id",
        F.struct("file_path", "block_start", "row").alias("place"),
        F.when(F.col("opens_file"), F.col("value"))
        .otherwise(F.concat(F.lit(RECORD_MARKER), "value"))
        .alias("text"),
    )


def use_log_task_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which log files are packed into partitions by their actual size.

    Spark's default open cost of 4 MB per file limits a task to 32 small logs, so task startup
    takes longer than parsing.
    """
    return session_settings(spark, LOG_TASK_SETTINGS)


def _extract_collection_id(path: Column) -> Column:
    return (
        F.regexp_extract(path, r"(?:.*/|\A)collection_id=(-?[0-9]+)/", 1)
        .try_cast("bigint")
        .alias("collection_id")
    )


def _list_folders(folder: TaskFolder, path: str) -> Iterator[tuple]:
    entries = folder.filesystem.get_file_info(FileSelector(folder.path(path)))
    return ((entry.base_name,) for entry in entries if not entry.is_file)


def _list_files(folder: TaskFolder, collection_id: int, path: str) -> Iterator[tuple]:
    for entry in folder.filesystem.get_file_info(
        FileSelector(folder.path(path), recursive=True)
    ):
        if entry.is_file:
            yield collection_id, posixpath.relpath(
                entry.path, folder.path()
            ), entry.base_name


def _read_file(folder: TaskFolder, path: str, *others: object) -> Iterator[tuple]:
    with folder.filesystem.open_input_file(folder.path(path)) as file:
        yield path, *others, file.read().decode(errors="replace")


def _read_blocks(folder: TaskFolder, path: str, *others: object) -> Iterator[tuple]:
    buffer = bytearray()
    with folder.filesystem.open_input_file(folder.path(path)) as file:
        while block := file.read(BLOCK_BYTES):
            last_line_end = block.rfind(b"\n") + 1
            if last_line_end:
                yield path, *others, (buffer + block[:last_line_end]).decode(
                    errors="replace"
                )
                buffer.clear()
            buffer += block[last_line_end:]
    if buffer:
        yield path, *others, buffer.decode(errors="replace")


def _flag_file_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first row of each file, the only one not preceded by a record marker.

    Spark's text source has no row index, so this compares the file paths of consecutive rows.
    """
    last_path = pa.array([""])
    for batch in filter(len, batches):
        first_split_paths = pc.if_else(
            pc.equal(batch["block_start"], 0), batch["file_path"].cast(pa.string()), ""
        )
        previous_paths = pa.concat_arrays([last_path, first_split_paths[:-1]])
        last_path = first_split_paths[-1:]
        yield batch.append_column(
            "opens_file",
            pc.and_(
                pc.not_equal(first_split_paths, ""),
                pc.not_equal(first_split_paths, previous_paths),
            ),
        )


register_pickle_by_value(__name__)
