"""Read dumped rows from the tar.gz archives produced by single-server collection runs.

A dump is the verbose output of the mysql client:

    --------------
    select * from server_cost
    --------------

    *************************** 1. row ***************************
     cost_name: row_evaluate_cost
    cost_value: NULL
    1 row in set (0.00 sec)

Archives are not splittable, so one task streams each archive and splits its dumps into rows.
The fields are then parsed with Spark expressions.
"""

import posixpath
import re
import tarfile
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.filesystem import TaskFolder
from slowfleet.scaling.python_tasks import flat_map_paths, register_pickle_by_value
from slowfleet.sources.folders import list_files

# Archive members that contain the two dumps, and the mysql client's null marker.
DUMP_FILE_SOURCES = {"schema_info.txt": "schema", "costs.txt": "costs"}
NULL = "NULL"
ARCHIVE_SUFFIX = ".tar.gz"
ROWS_SCHEMA = "collection_id bigint, path string, error string, source string, statement string, row_text string"

_SEPARATOR_PATTERN = re.compile(r"-{3,}\n")
_ROW_START_PATTERN = re.compile(r"\*{3,} (\d{1,18})\. row \*{3,}\n")
_ROW_COUNT_PATTERN = re.compile(r"(\d{1,18}) rows? in set\b")


def read_dumped_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return (collection_id, path, packed_at, error, source, statement, fields) from `collection_id=<n>/*.tar.gz`.

    Each archive also has one closing row without `source`. If that has an `error`, the others are not whole.
    """
    archives = (
        list_files(spark, archive_dir)
        .filter(F.col("file_name").endswith(ARCHIVE_SUFFIX))
        .drop("file_name")
    )
    rows = flat_map_paths(
        archives, partial(_read_archive, TaskFolder(spark, archive_dir)), ROWS_SCHEMA
    )
    timestamp_digits = F.regexp_extract("path", r"/([0-9]{14})[^/]*+\z", 1)
    packed_at = F.regexp_replace(
        timestamp_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return rows.withColumns(
        {"packed_at": packed_at, "fields": _parse_fields(F.col("row_text"))}
    ).drop("row_text")


def _parse_fields(row_text: Column) -> Column:
    """Parse a dumped row into an array of (field_name, field_value) structs.

    Field names are right-aligned, so a line starts a field only if its colon lines up with the first line's.
    """
    name_width = F.greatest(F.instr(row_text, ": ") - 1, F.lit(0))
    field_delimiter = F.concat(
        F.lit(r"\n(?=[^\n]{"), name_width.cast("string"), F.lit("}: )")
    )
    return F.transform(
        F.split(row_text, field_delimiter),
        lambda field: F.struct(
            F.ltrim(F.left(field, name_width)).alias("field_name"),
            F.nullif(F.substr(field, name_width + 3), F.lit(NULL)).alias("field_value"),
        ),
    )


def _read_archive(folder: TaskFolder, collection_id: int, path: str) -> Iterator[tuple]:
    error = None
    try:
        with folder.filesystem.open_input_stream(
            folder.path(path), compression="gzip"
        ) as stream:
            with tarfile.open(fileobj=stream, mode="r|") as archive:
                for member in archive:
                    if member.isfile() and (
                        source := DUMP_FILE_SOURCES.get(posixpath.basename(member.name))
                    ):
                        lines = (
                            line.decode(errors="replace")
                            for line in archive.extractfile(member)
                        )
                        yield from (
                            (collection_id, path, None, source, *row)
                            for row in _split_dump_rows(lines)
                        )
            # Read to EOF to verify the gzip checksum, which follows the last member.
            stream.read()
    except (OSError, EOFError, tarfile.TarError) as exc:
        error = str(exc) or type(exc).__name__
    yield collection_id, path, error, None, None, None


def _split_dump_rows(lines: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield (statement, row text) for each row in a dump.

    Row headers and result footers must have the expected row number, which distinguishes them from
    similar lines inside a value.
    """
    statement_lines = []
    in_statement = False
    row_lines = []
    row_no = 0
    for line in lines:
        starts_row = (match := _ROW_START_PATTERN.fullmatch(line)) and int(
            match[1]
        ) == row_no + 1
        ends_result = (match := _ROW_COUNT_PATTERN.match(line)) and int(
            match[1]
        ) == row_no
        if (starts_row or ends_result) and not in_statement:
            if row_no:
                yield "".join(statement_lines).removesuffix("\n"), "".join(
                    row_lines
                ).removesuffix("\n")
            row_lines = []
            row_no = row_no + 1 if starts_row else 0
        elif row_no:
            row_lines.append(line)
        elif _SEPARATOR_PATTERN.fullmatch(line):
            in_statement = not in_statement
            statement_lines = [] if in_statement else statement_lines
        elif in_statement:
            statement_lines.append(line)
    if row_no:
        raise EOFError("a dump ends inside a row")


register_pickle_by_value(__name__)
