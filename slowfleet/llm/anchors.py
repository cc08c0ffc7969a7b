"""Select a content-defined anchor (minimizer) for every sliding window of bytes.

The anchor is the minimum hash among the window's fixed-length substrings. Identical windows have
the same anchor, and adjacent windows usually share one, so a text has far fewer anchor runs than
windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slowfleet.scaling.python_tasks import register_pickle_by_value

WINDOWS_PER_STEP = 1 << 15
# The anchor never changes in periodic text, so long runs are split to stay under twice this many windows.
LONG_RUN_THRESHOLD = 512
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Only a `periodic` run can contain duplicate windows."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[AnchorRuns]:
    """Group the windows of the concatenated texts into anchor runs, excluding windows that cross a text boundary."""
    window_ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.union1d(offsets, window_ends)
    for base in range(0, len(data) - window_bytes + 1, WINDOWS_PER_STEP):
        hashes = _substring_hashes(
            data[base : base + WINDOWS_PER_STEP + window_bytes - 1], anchor_bytes
        )
        anchor_positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        anchors = hashes[anchor_positions]
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[LONG_RUN_THRESHOLD::LONG_RUN_THRESHOLD] |= (
            np.diff(anchors[::LONG_RUN_THRESHOLD]) == 0
        )
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True

        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=len(anchors))
        text_idx = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + starts < window_ends[text_idx]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        text_idx = text_idx[in_bounds]
        periodic = anchor_positions[starts] != anchor_positions[starts + counts - 1]
        yield AnchorRuns(
            text_idx,
            base + starts - offsets[text_idx],
            counts,
            anchors[starts].view(np.int64),
            periodic,
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every substring of `length` bytes, using prefix doubling."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(length):
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, step, 1 << 64))
            + hashes[step:]
        )
    return (hashes ^ (hashes >> 32)) * np.uint64(HASH_MULTIPLIER)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window, comparing only the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size):
        minima = np.minimum(minima[:-step], minima[step:])
    return minima.view(np.int64) & 0xFFFFFFFF


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


register_pickle_by_value(__name__)
