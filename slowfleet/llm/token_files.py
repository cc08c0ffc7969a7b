"""Store a corpus as Huffman-coded token ids, in files sorted by `doc_id`.

All files share one Huffman code, built from the token frequencies of the whole corpus. Each file is
self-contained and little-endian:

    header         magic, vocabulary size, document count, block count
    code lengths   uint8 per token id; they define the canonical code
    documents      one `DOCUMENT` entry per document
    checkpoints    uint64 per block: its bit offset within its document
    payload        each document's codes, most significant bit first, padded to a byte boundary

Each document, and each 256-token block within it, can be decoded independently. The Parquet table
`manifest` lists the files with their starting token offsets. It is written last, so any file it
doesn't list is an orphan from a failed task attempt.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowfleet.filesystem import TaskFolder, exists, make_folder
from slowfleet.llm.batches import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    sizes_to_offsets,
    chunk_slices,
    use_small_batches,
)
from slowfleet.llm.documents import KEY, key_columns, text_or_empty
from slowfleet.llm.huffman import (
    CanonicalCode,
    EncodedSequences,
    block_counts,
    compute_code_lengths,
)
from slowfleet.llm.tokenization import Vocabulary, tokenize
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.running import with_running_aggregates, sum_before
from slowfleet.scaling.staging import repartition_if_small, stage

MAGIC = b"HUFFTOK1"
HEADER = "<8sQQQ"
DOCUMENT = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)

FILE_BYTES = 32 * 1024 * 1024
TOKENS_PER_STEP = 1 << 19
ORDER = [*KEY, "row"]
ENCODED_SCHEMA = "doc_id bigint, text_hash bigint, row bigint, n_tokens bigint, checkpoints binary, payload binary"
FILES_SCHEMA = "file_name string, n_documents bigint, n_tokens bigint, n_bytes bigint"
TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_code_bits: int = 18,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each document, append the end-of-document token and write the files to a new folder.

    A null or empty text produces only the end token. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text hash. `max_code_bits` sets the size of the decoding table,
    and must be large enough to give every token id in use a distinct code.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    texts = repartition_if_small(
        docs.select(*key_columns(), text_or_empty().alias("text"))
    )
    with use_small_batches(spark):
        tokens = stage(
            tokenize(texts, vocabulary).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        lengths = compute_code_lengths(
            _id_counts(tokens, vocabulary.id_type, vocabulary.size), max_code_bits
        )
    make_folder(spark, folder)
    write_partition = partial(
        _write_files,
        folder=TaskFolder(spark, folder),
        lengths=lengths,
        file_bytes=file_bytes,
    )
    encoded = tokens.mapInArrow(
        partial(_encode, id_type=vocabulary.id_type, lengths=lengths), ENCODED_SCHEMA
    )
    files = (
        encoded.repartitionByRange(*ORDER)
        .sortWithinPartitions(*ORDER)
        .mapInArrow(write_partition, FILES_SCHEMA)
    )
    offset_aggs = {"start": sum_before(F.col("n_tokens"))}
    manifest = with_running_aggregates(
        files.withColumn("corpus", F.lit(0)), ["corpus"], ["file_name"], offset_aggs
    )
    manifest.drop("corpus").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document: `start` is its global token offset, `ids` uint32 bytes."""
    manifest = spark.read.schema("file_name string, start bigint").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        partial(_read_files, folder=TaskFolder(spark, folder)), TOKENS_SCHEMA
    )


def _id_counts(
    tokens: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count token ids across the corpus. Tasks pre-aggregate, and the vocabulary size bounds the collected result."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary_size, np.int64)
        for _, ids, _ in _id_arrays(batches, id_type):
            totals += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["id", "count"]
        )

    freqs = (
        tokens.select("ids")
        .mapInArrow(count_ids, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[freqs[0].to_numpy()] = freqs[1].to_numpy()
    return counts


def _id_arrays(batches: Iterator[pa.RecordBatch], id_type: np.dtype) -> Iterator[tuple]:
    """Yield size-bounded chunks of documents, with their concatenated token ids and per-document token counts."""
    for batch in batches:
        sizes = byte_sizes(batch["ids"]).astype(np.int64) // id_type.itemsize
        for chunk in chunk_slices(sizes, TOKENS_PER_STEP):
            yield batch[chunk], flatten_bytes(batch["ids"][chunk])[0].view(
                id_type
            ), sizes[chunk]


def _encode(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    for docs, ids, sizes in _id_arrays(batches, id_type):
        payload, byte_offsets, checkpoints = code.encode(ids, sizes)
        checkpoints = to_binary_array(
            checkpoints.astype("<u8"), 8 * sizes_to_offsets(block_counts(sizes))
        )
        columns = [
            *docs.select(ORDER).columns,
            sizes,
            checkpoints,
            to_binary_array(payload, byte_offsets),
        ]
        yield pa.record_batch(columns, [*ORDER, "n_tokens", "checkpoints", "payload"])


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: TaskFolder,
    lengths: np.ndarray,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's token files. File names sort in corpus order and are unique per task attempt."""
    for file_number, docs in enumerate(_file_contents(batches, file_bytes)):
        file_name = f"{TaskContext.get().partitionId():07d}-{file_number:05d}-{uuid.uuid4().hex[:12]}.tokens"
        index = np.empty(len(docs), DOCUMENT)
        index["doc_id"], index["has_id"] = (
            docs["doc_id"].fill_null(0),
            docs["doc_id"].is_valid(),
        )
        index["n_tokens"], index["n_bytes"] = docs["n_tokens"], byte_sizes(
            docs["payload"]
        )
        (checkpoints, _), (payload, _) = flatten_bytes(
            docs["checkpoints"]
        ), flatten_bytes(docs["payload"])
        header = struct.pack(
            HEADER, MAGIC, len(lengths), len(index), len(checkpoints) // 8
        )
        with folder.filesystem.open_output_stream(
            folder.path(file_name), compression=None
        ) as stream:
            n_bytes = sum(
                map(
                    stream.write,
                    [header, lengths, index.tobytes(), checkpoints, payload],
                )
            )
        n_tokens = int(index["n_tokens"].sum())
        entry = {
            "file_name": file_name,
            "n_documents": len(index),
            "n_tokens": n_tokens,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _file_contents(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        *full_chunks, remainder = chunk_slices(
            byte_sizes(buffer["payload"]) + DOCUMENT.itemsize, file_bytes
        )
        yield from (buffer[chunk] for chunk in full_chunks)
        buffer = buffer[remainder]
    if buffer is not None:
        yield buffer


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: TaskFolder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            with folder.filesystem.open_input_file(
                folder.path(entry["file_name"])
            ) as stream:
                yield from _read_file(stream, entry["start"])


def _read_file(stream: pa.NativeFile, token_offset: int) -> Iterator[pa.RecordBatch]:
    def read_array(dtype: np.dtype | str, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    magic, vocabulary_size, n_documents, n_blocks = struct.unpack(
        HEADER, stream.read(struct.calcsize(HEADER))
    )
    if magic != MAGIC:
        raise ValueError("Not a token file")
    code = CanonicalCode(read_array("u1", vocabulary_size))
    index = read_array(DOCUMENT, n_documents)
    checkpoints = read_array("<u8", n_blocks).astype(np.int64)
    sizes = index["n_tokens"].astype(np.int64)
    starts = token_offset + sizes_to_offsets(sizes)[:-1]
    block_offsets = sizes_to_offsets(block_counts(sizes))
    for chunk in chunk_slices(
        block_counts(sizes), block_counts(np.array(TOKENS_PER_STEP))
    ):
        docs = index[chunk]
        byte_offsets = sizes_to_offsets(docs["n_bytes"])
        bit_offsets = checkpoints[
            block_offsets[chunk.start] : block_offsets[chunk.stop]
        ]
        ids = code.decode(
            EncodedSequences(
                read_array("u1", byte_offsets[-1]), byte_offsets, bit_offsets
            ),
            sizes[chunk],
        )
        doc_ids = pa.array(docs["doc_id"].copy(), mask=~docs["has_id"])
        id_bytes = to_binary_array(
            ids.astype("<u4", copy=False), 4 * sizes_to_offsets(sizes[chunk])
        )
        columns = [doc_ids, starts[chunk], sizes[chunk], id_bytes]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


register_pickle_by_value(__name__)
