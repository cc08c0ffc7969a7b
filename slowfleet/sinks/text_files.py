"""Write named text files from the executors, with one folder per collection.

Spark's built-in writers generate file names, but users and tools expect `general_info.csv` or a
plan's original name. Files are written through Arrow file systems (mounted, HDFS, S3, GCS, Azure).

Outputs that grow with the data are always written as a folder of ordered part files, regardless of
size: `table_list.txt` becomes `table_list/part-00000000.txt` and so on.
"""

import hashlib
import itertools
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowfleet.filesystem import OBJECT_STORES, TaskFolder, make_folder
from slowfleet.scaling.groups import get_max_group_rows, split_by_group_size
from slowfleet.scaling.python_tasks import (
    register_pickle_by_value,
    flat_map_sorted_groups,
)
from slowfleet.scaling.running import with_running_aggregates, sum_before
from slowfleet.scaling.staging import stage

FILE_KEYS = ["collection_id", "subfolder", "file_name"]
WRITE_RESULT_SCHEMA = "collection_id bigint, subfolder string, file_name string, path string, record_count bigint"
STAGING_FOLDER = "_unfinished"
BYTES_PER_ROW = 512
# Weight of a row with `in_parts` false: it may be an entire file, which costs as much to write as many lines.
ROWS_PER_FILE = 32
# File name length limit on most file systems.
MAX_NAME_BYTES = 255


def to_file_records(
    df: DataFrame,
    file_name: str | Column,
    text: Column,
    position: Column | None = None,
    subfolder: str = "",
    in_parts: bool | Column = True,
) -> DataFrame:
    """Convert rows to file records, which are written in (`position`, `text`) order.

    `text` must include its line ending. If `in_parts` is false, the file must have a bounded row count.
    """
    return df.select(
        "collection_id",
        F.lit(subfolder).alias("subfolder"),
        F.lit(file_name).alias("file_name"),
        (F.lit(0) if position is None else position).alias("position"),
        text.alias("text"),
        F.lit(in_parts).alias("in_parts"),
    )


def write_text_files(
    records: DataFrame, folder: str, fits: bool = False, work_dir: str | None = None
) -> DataFrame:
    """Return one row per file or part under `folder/collection_id=N/`; computing the rows writes the files.

    Unless the caller knows that each list `fits` one task, the records are read several times. A
    file is written in `work_dir` and renamed into place when complete, so retried and speculative
    tasks are harmless.
    """
    spark = records.sparkSession
    row_weight = F.expr(f"if(in_parts, 1 + octet_length(text) DIV {BYTES_PER_ROW}, 0)")
    small_groups, large_groups = (
        (records, None) if fits else split_by_group_size(records, FILE_KEYS, row_weight)
    )
    records = small_groups.withColumn("part", F.when(F.col("in_parts"), 0))
    if large_groups is not None:
        with_offsets = with_running_aggregates(
            large_groups,
            FILE_KEYS,
            ["position", "text"],
            {"part": sum_before(row_weight)},
        )
        records = records.unionByName(
            with_offsets.withColumn(
                "part", F.expr(f"part DIV {get_max_group_rows(spark)}")
            )
        )
    work_dir = work_dir or f"{folder}/{STAGING_FOLDER}"
    make_folder(spark, work_dir)
    write_fn = partial(
        _write_file, TaskFolder(spark, folder), TaskFolder(spark, work_dir)
    )
    return flat_map_sorted_groups(
        records.drop("in_parts"),
        [*FILE_KEYS, "part"],
        ["position", "text"],
        write_fn,
        WRITE_RESULT_SCHEMA,
    )


def write_new_folders(records: DataFrame, folder: str, fits: bool = False) -> DataFrame:
    """Write files like `write_text_files`, but into an empty output folder.

    File systems serialize cross-directory renames regardless of task parallelism, so a collection that
    fits in one task is staged by that task and committed with a single folder rename. Larger collections
    are distributed across tasks by file. With `fits`, all are, since that scans the records only once.
    """
    if fits:
        return write_text_files(records, folder, fits)
    spark = records.sparkSession
    row_weight = F.expr(
        f"if(in_parts, 1, {ROWS_PER_FILE}) + octet_length(text) DIV {BYTES_PER_ROW}"
    )
    small_groups, large_groups = split_by_group_size(
        records, ["collection_id"], row_weight
    )
    work_dir = f"{folder}/{STAGING_FOLDER}"
    make_folder(spark, work_dir)
    write_fn = partial(
        _write_folder, TaskFolder(spark, folder), TaskFolder(spark, work_dir)
    )
    sort_cols = ["subfolder", "file_name", "in_parts", "position", "text"]
    written_files = flat_map_sorted_groups(
        small_groups.select("collection_id", *sort_cols),
        ["collection_id"],
        sort_cols,
        write_fn,
        WRITE_RESULT_SCHEMA,
    )
    return (
        written_files
        if large_groups is None
        else written_files.unionAll(write_text_files(stage(large_groups), folder))
    )


def sanitize_file_name(file_name: str) -> str:
    """Return a valid file name unchanged; otherwise return its hash followed by a sanitized suffix of the name."""
    encoded = file_name.encode()
    if len(encoded) <= MAX_NAME_BYTES and not re.search(
        r"[/\0]|\A\.{0,2}\Z", file_name
    ):
        return file_name
    suffix = re.sub(
        r"[/\0]", "_", encoded[-MAX_NAME_BYTES // 2 :].decode(errors="ignore")
    )
    return f"{hashlib.sha256(encoded).hexdigest().upper()}-{suffix}"


def get_parts_folder_name(file_name: str) -> str:
    """Return the name of the folder that contains an output's part files."""
    return posixpath.splitext(file_name)[0]


def _path_in_collection(subfolder: str, file_name: str, part: int | None) -> str:
    name = sanitize_file_name(file_name)
    if part is not None:
        name = f"{get_parts_folder_name(name)}/part-{part:08d}{posixpath.splitext(name)[1]}"
    return posixpath.join(subfolder, name)


def _write_folder(
    folder: TaskFolder, work: TaskFolder, key: tuple, records: Iterator[tuple]
) -> Iterator[tuple]:
    """Write one collection's files to a staging folder and commit it with a rename.

    A folder already committed by another task attempt is complete and is not overwritten. Object
    stores skip staging because each object write is atomic.
    """
    (collection_id,) = key
    filesystem = folder.filesystem
    collection_dir = f"collection_id={collection_id}"
    use_staging = filesystem.type_name not in OBJECT_STORES
    write_dir = (
        work.path(uuid.uuid4().hex) if use_staging else folder.path(collection_dir)
    )
    created_dirs = {""}
    filesystem.create_dir(write_dir)
    for (subfolder, file_name, in_parts), rows in itertools.groupby(
        records, itemgetter(0, 1, 2)
    ):
        path = _path_in_collection(subfolder, file_name, 0 if in_parts else None)
        if (parent := path.rpartition("/")[0]) not in created_dirs:
            filesystem.create_dir(f"{write_dir}/{parent}")
            created_dirs.add(parent)
        encoded_records = [row[-1].encode() for row in rows]
        with filesystem.open_output_stream(
            f"{write_dir}/{path}", compression=None
        ) as stream:
            stream.write(b"".join(encoded_records))
        yield collection_id, subfolder, file_name, f"{collection_dir}/{path}", len(
            encoded_records
        )
    if use_staging and not folder.holds(collection_dir):
        filesystem.move(write_dir, folder.path(collection_dir))


def _write_file(
    folder: TaskFolder, work: TaskFolder, key: tuple, records: Iterator[tuple]
) -> Iterator[tuple]:
    collection_id, subfolder, file_name, part = key
    path = f"collection_id={collection_id}/{_path_in_collection(subfolder, file_name, part)}"
    staging_path = work.path(uuid.uuid4().hex)
    record_count = 0
    with folder.filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=65536
    ) as stream:
        for _, text in records:
            stream.write(text.encode())
            record_count += 1
    folder.filesystem.create_dir(folder.path(posixpath.dirname(path)))
    folder.filesystem.move(staging_path, folder.path(path))
    yield collection_id, subfolder, file_name, path, record_count


register_pickle_by_value(__name__)
