"""Canonical, length-limited Huffman coding for token ids, with independently decodable blocks."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from slowfleet.llm.batches import sizes_to_offsets, local_positions
from slowfleet.scaling.python_tasks import register_pickle_by_value

BLOCK_TOKENS = 256
# A code of this length still fits in a 32-bit word with up to seven leading or trailing bits for byte alignment.
MAX_CODE_BITS = 24


class EncodedSequences(NamedTuple):
    """Byte-aligned encoded sequences. A checkpoint is a block's bit offset from the start of its sequence."""

    payload: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS}, and enough for {len(used_ids)} different ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


def block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks, and therefore checkpoints, for each sequence size."""
    return (sizes.astype(np.int64) + BLOCK_TOKENS - 1) // BLOCK_TOKENS


class CanonicalCode:
    """A canonical Huffman code, fully defined by its lengths: codes are assigned in (length, id) order."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ordered_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_shares = 1 << (
            self.max_bits - lengths[self._ordered_ids].astype(np.int64)
        )

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> EncodedSequences:
        """Encode concatenated sequences of the given sizes. Requires at least one sequence, and none may be empty."""
        offsets = sizes_to_offsets(sizes)
        bit_widths = self.lengths.take(ids).astype(np.int64)
        bit_widths[offsets[1:] - 1] += -np.add.reduceat(bit_widths, offsets[:-1]) % 8
        bit_offsets = sizes_to_offsets(bit_widths)
        # Pack each code into a 64-bit frame aligned to its 32-bit word; the lower half overflows into the next word.
        shifts = bit_offsets[:-1].view(np.uint64) & 31
        is_word_start = np.concatenate([[True], shifts[1:] < shifts[:-1]])
        frames = np.bitwise_or.reduceat(
            self._left_aligned.take(ids) >> shifts, np.flatnonzero(is_word_start)
        )
        words = np.zeros(len(frames) + 1, np.uint32)
        words[1:] = frames
        words[:-1] |= (frames >> 32).astype(np.uint32)

        n_blocks = block_counts(sizes)
        sequence_starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[sequence_starts + BLOCK_TOKENS * local_positions(n_blocks)]
            - bit_offsets[sequence_starts]
        )
        payload = words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8]
        return EncodedSequences(payload, bit_offsets[offsets] // 8, checkpoints)

    def decode(self, encoded: EncodedSequences, sizes: np.ndarray) -> np.ndarray:
        """Decode to uint32 token ids. Vectorized across blocks, with one table lookup per block at each step."""
        n_blocks = block_counts(sizes)
        bit_offsets = (
            np.repeat(8 * encoded.byte_offsets[:-1], n_blocks) + encoded.checkpoints
        )
        # Partial blocks are decoded past their end; the extra tokens are discarded afterwards.
        padded = np.concatenate([encoded.payload, np.zeros(4 * BLOCK_TOKENS, np.uint8)])
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty((BLOCK_TOKENS, len(bit_offsets)), np.uint32)
        for step in range(min(BLOCK_TOKENS, sizes.max(initial=0))):
            next_bits = word_at_byte.take(bit_offsets >> 3) >> (
                32 - self.max_bits - (bit_offsets & 7)
            )
            entries = self._table.take(next_bits & (len(self._table) - 1))
            ids[step] = entries >> 8
            bit_offsets += entries & 0xFF
        remaining_tokens = np.repeat(sizes, n_blocks) - BLOCK_TOKENS * local_positions(
            n_blocks
        )
        return ids.T[np.arange(BLOCK_TOKENS) < remaining_tokens[:, None]]

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered_ids] = sizes_to_offsets(self._table_shares)[:-1].astype(
            np.uint64
        ) << (64 - self.max_bits)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table indexed by the next `max_bits` bits. Each entry is `(id << 8) | code_length`."""
        entries = (self._ordered_ids << 8 | self.lengths[self._ordered_ids]).astype(
            np.uint32
        )
        return np.resize(np.repeat(entries, self._table_shares), 1 << self.max_bits)


register_pickle_by_value(__name__)
