"""Write web pages to WARC archives and read them back through an index.

The writer stores each record's file, offset, length, URL and digest in the Parquet table `index`.
The reader takes any subset of that table, sorts it by file and offset, and fetches nearby records
with a single byte-range read. Archives are never scanned.

The index is committed after the files. File names are unique per task attempt, so any file missing
from the index is an orphan from a failed attempt.
"""

import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slowfleet.filesystem import TaskFolder, make_folder
from slowfleet.llm.bloom import bloom_filter_join
from slowfleet.llm.documents import text_or_empty
from slowfleet.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    Capture,
    build_warcinfo_record,
    build_page_record,
    parse_record,
    payload_digest,
)
from slowfleet.scaling.expressions import with_pushdown_barrier
from slowfleet.scaling.joins import lookup_join
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.staging import stage

FILE_BYTES = 1 << 30
INDEX_ROWS_PER_BATCH = 1024
# Reading across a gap this small is cheaper than another request.
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 4 * 1024 * 1024
TASK_BYTES = 64 * 1024 * 1024

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_id": pa.string(),
        "response_id": pa.string(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "response_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
PAYLOAD_COLUMNS = ["payload", "payload_bytes", "payload_digest"]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per (page_id, url, html) row, plus the index, to a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response record and the others become revisit records. Null ids sort lowest and the URL
    breaks ties; rows equal in all three columns produce identical records. Null html becomes an
    empty payload, and a missing URL is written as about:blank. Other columns are ignored.
    `captured_at` defaults to now.
    """
    spark = pages.sparkSession
    page = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    df = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads by SHA-256.
    df = df.withColumn(
        "content", with_pushdown_barrier(F.unhex(F.sha2("payload", 256)))
    )
    groups = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("count"))
    )
    records = bloom_filter_join(
        df, stage(groups.where("count > 1").drop("count")), ["content"], "left"
    ).selectExpr("page.*", "payload", "nullif(original, page) AS original")
    make_folder(spark, folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files, folder=TaskFolder(spark, folder), date=date, file_bytes=file_bytes
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one `INDEX_SCHEMA` row per record. For response records, `response_id` equals `record_id`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records in `index_df` as `RECORDS_SCHEMA` rows. Revisits are returned as stored, without a payload."""
    spark = index_df.sparkSession
    total_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    n_tasks = min(
        total_bytes // MAX_READ_BYTES,
        spark.sparkContext.defaultParallelism + total_bytes // TASK_BYTES,
    )
    return (
        index_df.select("file_name", "offset", "length")
        .repartition(n_tasks + 1, "file_name", F.expr(f"offset DIV {MAX_READ_BYTES}"))
        .sortWithinPartitions("file_name", "offset")
        .mapInArrow(
            partial(_read_ranges, folder=TaskFolder(spark, folder)),
            from_arrow_schema(RECORDS_SCHEMA),
        )
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Like `read_records`, but resolve each revisit's payload from its response, which need not be in `index_df`."""
    revisits = index_df.where("record_id != response_id")
    responses = read_index(index_df.sparkSession, folder).where(
        "record_id = response_id"
    )
    originals = responses.join(
        revisits.select("response_id").distinct(), "response_id"
    ).dropDuplicates(["response_id"])
    payloads = read_records(originals, folder).select("response_id", *PAYLOAD_COLUMNS)
    resolved = lookup_join(
        read_records(revisits, folder).drop(*PAYLOAD_COLUMNS), payloads, ["response_id"]
    )
    return (
        read_records(index_df.where("record_id = response_id"), folder)
        .unionByName(resolved)
        .drop("response_id")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group a file's sorted (start, end) byte ranges so that each group can be fetched in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or end - group[0][0] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with folder.filesystem.open_output_stream(
            folder.path(name), compression=None, buffer_size=1 << 20
        ) as stream:
            entries = _fill_file(
                stream, name, itertools.chain([first_page], pages), date, file_bytes
            )
            for index_rows in itertools.batched(entries, INDEX_ROWS_PER_BATCH):
                yield _to_record_batch(index_rows, INDEX_SCHEMA)


def _fill_file(
    stream: pa.NativeFile, name: str, pages: Iterator[dict], date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write pages until the file reaches `file_bytes`, yielding an index row for each."""
    offset = stream.write(build_warcinfo_record(name, date))
    for row in pages:
        page = Capture(row["page_id"], row["url"])
        original = row["original"] and Capture(**row["original"])
        digest = payload_digest(row["payload"])
        length = stream.write(
            build_page_record(page, row["payload"], digest, date, original)
        )
        record_id = page.record_id(digest)
        yield *page, digest, record_id, (
            original.record_id(digest) if original else record_id
        ), name, offset, length
        offset += length
        if offset >= file_bytes:
            return


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for name, file_entries in itertools.groupby(entries, key=itemgetter(0)):
        with folder.filesystem.open_input_file(folder.path(name)) as file:
            for ranges in coalesce_ranges(
                (offset, offset + length) for _, offset, length in file_entries
            ):
                base_offset = ranges[0][0]
                data = memoryview(
                    file.read_at(ranges[-1][1] - base_offset, base_offset)
                )
                yield _to_record_batch(
                    [
                        _parse_record_row(data[start - base_offset : end - base_offset])
                        for start, end in ranges
                    ],
                    RECORDS_SCHEMA,
                )


def _parse_record_row(gzip_member: memoryview) -> tuple:
    fields, payload = parse_record(gzip_member)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    response_id = fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
    url = fields["WARC-Target-URI"]
    record_type = fields["WARC-Type"]
    return (
        page_id,
        url,
        record_type,
        refers_to,
        response_id,
        payload,
        len(payload),
        digest,
    )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


register_pickle_by_value(__name__)
