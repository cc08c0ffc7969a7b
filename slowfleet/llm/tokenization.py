"""Convert text to token ids using a `tokenizers` tokenizer file.

A small set of repeated words makes up most of a corpus. When a tokenizer is known to encode words
independently, each task encodes every distinct word once and assembles the texts from the cached
results. Other tokenizers encode the full texts. Both paths produce the same ids.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from slowfleet.llm.batches import (
    to_binary_array,
    byte_sizes,
    flatten_bytes,
    chunk_slices,
)
from slowfleet.scaling.python_tasks import register_pickle_by_value
from slowfleet.scaling.staging import estimate_size_bytes

BYTES_PER_STEP = 2 * 1024 * 1024
# Each task starts with an empty word cache, so small splits are coalesced to this much stored input.
INPUT_BYTES_PER_TASK = 128 * 1024 * 1024
# Cache capacity: about a million words and their token ids.
MEMORY_BYTES = 32 * 1024 * 1024
MEMORY_SLOTS = 1 << 22

# The pipeline of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Vocabulary:
    """A tokenizer definition and its end-of-document id. The file is read on the driver and serialized with tasks."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        self.wordwise = _encodes_words_alone(json.loads(self.definition))


def tokenize(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text`, which must be the last column and non-null, with `ids`: the bytes of an `id_type` array."""
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // INPUT_BYTES_PER_TASK,
    )
    schema = df.drop("text").schema.add("ids", "binary")
    return df.coalesce(min(n_tasks, np.iinfo(np.int32).max)).mapInArrow(
        partial(_tokenize_batches, vocabulary), schema
    )


def _tokenize_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = (_WordEncoder if vocabulary.wordwise else _TextEncoder)(
        vocabulary.definition, vocabulary.id_type
    )
    end_token = np.array(vocabulary.end_id, vocabulary.id_type).tobytes()
    for batch in batches:
        for chunk in chunk_slices(byte_sizes(batch["text"]), BYTES_PER_STEP):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"][chunk]), end_token, b""
            )
            yield batch[chunk].drop_columns("text").append_column("ids", ids)


def _encodes_words_alone(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORDWISE_PRETOKENIZERS
        and not any(token["normalized"] for token in definition["added_tokens"])
    )


class _TextEncoder:
    def __init__(self, definition: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type_code = id_type.char

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), pa.binary())

    def _ids(self, text: str) -> bytes:
        return array(
            self.type_code, self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class _WordEncoder(_TextEncoder):
    def __init__(self, definition: str, id_type: np.dtype):
        super().__init__(definition, id_type)
        self.model = self.tokenizer.model
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = (
            "|".join(re.escape(token.content) for token in added_tokens) or "^$"
        )
        self.memory = _WordMemory()

    def encode(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self.memory.ids_of(dict_encoded.dictionary, self._word_ids)
        data, word_offsets = flatten_bytes(ids.take(dict_encoded.indices))
        encoded = to_binary_array(data, word_offsets[first_word_indices])
        # Added tokens are matched before lowercasing and splitting, so a text that may contain one is encoded whole.
        has_added_token = pc.match_substring_regex(
            texts, self.added_tokens, ignore_case=True
        )
        return pc.replace_with_mask(
            encoded, has_added_token, super().encode(texts.filter(has_added_token))
        )

    def _word_ids(self, word: bytes) -> bytes:
        if not word.isalpha():
            return self._ids(word.decode(errors="replace"))
        # Normalization and pre-tokenization are no-ops for a-z words, so call the model directly.
        return array(
            self.type_code, [token.id for token in self.model.tokenize(word.decode())]
        ).tobytes()


class _WordMemory:
    """A word-to-ids cache in flat arrays, a quarter the size of a dict. Hash collisions overwrite the slot."""

    def __init__(self):
        self.slots = np.zeros(MEMORY_SLOTS, np.int32)
        self.words = self.ids = pa.array([b""], pa.binary())

    def ids_of(self, words: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        values = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, values), np.int64, len(values)) % MEMORY_SLOTS
        entries = self.slots[slots]
        misses = np.flatnonzero(pc.not_equal(self.words.take(entries), words))
        entries[misses] = len(self.words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self.ids, pa.array(map(encode, values[misses]), pa.binary())]
        )
        if self.words.nbytes + ids.nbytes <= MEMORY_BYTES:
            self.slots[slots[misses]] = entries[misses]
            self.words, self.ids = (
                pa.concat_arrays([self.words, words.take(misses)]),
                ids,
            )
        return ids.take(entries)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts, and the index of each text's first word.

    Words are split at spaces and line feeds, and between a-z and a following comma or period.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[:-1] & ~is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pc.ascii_rtrim(to_binary_array(data, boundaries).view(pa.string()), " \n")
    return words.view(pa.binary()), np.searchsorted(boundaries, offsets)


register_pickle_by_value(__name__)
