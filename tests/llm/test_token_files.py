import heapq
import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from slowfleet.llm import tokenization
from slowfleet.llm.huffman import (
    BLOCK_TOKENS,
    CanonicalCode,
    EncodedSequences,
    compute_code_lengths,
)
from slowfleet.llm.queries import END_ID, TOKENIZER_FILE, encoded_tokens
from slowfleet.llm.token_files import read_token_files, write_token_files
from slowfleet.llm.tokenization import Vocabulary, tokenize
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def tokenizer_path(file_name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


def encode_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
    ).tobytes()


def test_code_cost_matches_huffman_when_length_limit_is_not_binding():
    counts = np.random.default_rng(1).integers(0, 500, 300)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert counts @ compute_code_lengths(counts, 24) == cost


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    feasible_lengths = (
        lengths
        for lengths in itertools.product(range(1, 5), repeat=8)
        if sum(2.0**-n for n in lengths) <= 1
    )
    assert counts @ compute_code_lengths(counts, 4) == min(
        counts @ lengths for lengths in feasible_lengths
    )
    assert compute_code_lengths(counts, 4).max() == 4
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(counts, 2)


@pytest.mark.parametrize(
    "counts",
    [[0, 5], [1, 1, 0, 7], [2**n for n in range(40)]],
    ids=["one id", "few", "long codes"],
)
def test_round_trip_and_decoding_from_checkpoint(counts):
    code = CanonicalCode(compute_code_lengths(np.array(counts), 24))
    sizes = np.array([3 * BLOCK_TOKENS + 1, 1, BLOCK_TOKENS, BLOCK_TOKENS - 1, 2])
    ids = np.random.default_rng(2).choice(np.flatnonzero(counts), sizes.sum())
    encoded = code.encode(ids, sizes)
    assert code.decode(encoded, sizes).tolist() == ids.tolist()
    third_block = EncodedSequences(
        encoded.payload, encoded.byte_offsets[:2], encoded.checkpoints[2:3]
    )
    assert (
        code.decode(third_block, np.array([BLOCK_TOKENS])).tolist()
        == ids[2 * BLOCK_TOKENS : 3 * BLOCK_TOKENS].tolist()
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, name):
    rng = random.Random(5)
    fragments = [
        *"aZ'.,!1 \n\t\r\x0b\x1c\x85\xa0\x00éÉİΣ́K中😀",
        "'s",
        "'LL",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(20))))
        for doc_id in range(-5, 1500)
    ]
    rows += [
        (None, "no id"),
        (2000, None),
        (2001, ""),
        (7, "again"),
        (7, "again"),
        (2002, generate_text(1, 50_000)),
        (2003, "x" * 9000),
    ]
    vocabulary = Vocabulary(tokenizer_path(name), END_ID)
    assert vocabulary.wordwise == (name == TOKENIZER_FILE)
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        vocabulary,
        file_bytes=20_000,
    )
    assert len(list(tmp_path.glob("*.tokens"))) > 2
    (tmp_path / "0000000-00000-lost.tokens").write_bytes(b"what a lost task left")

    actual = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = sort_rows(
        (doc_id, encode_token_bytes(tokenizer, text)) for doc_id, text in rows
    )
    assert sort_rows(row[2:] for row in actual) == expected
    assert [row[2] for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row[0] for row in actual] == [
        0,
        *itertools.accumulate(row[1] for row in actual[:-1]),
    ]


def test_word_cache_overflow_and_collisions_do_not_change_token_ids(spark, monkeypatch):
    for name, value in {
        "MEMORY_SLOTS": 7,
        "MEMORY_BYTES": 2000,
        "BYTES_PER_STEP": 300,
    }.items():
        monkeypatch.setattr(tokenization, name, value)
    rows = [(doc_id, generate_text(doc_id % 9, 20)) for doc_id in range(60)]
    token_rows = collect_sorted_rows(
        tokenize(documents(spark, rows), Vocabulary(tokenizer_path(), END_ID))
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    uint32_ids = [
        np.frombuffer(ids, np.uint16).astype("<u4").tobytes() for _, ids in token_rows
    ]
    assert uint32_ids == [encode_token_bytes(tokenizer, text) for _, text in rows]


def test_empty_corpus_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), Vocabulary(tokenizer_path(), END_ID)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), str(tmp_path), Vocabulary(tokenizer_path(), END_ID)
        )


def test_query_matches_reference_tokenizer(spark, data_dir, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    start = 0
    for row in (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = encode_token_bytes(tokenizer, row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert (
        collect_sorted_rows(
            encoded_tokens(spark, str(data_dir / "sf0.001"), str(tmp_path))
        )
        == expected
    )
