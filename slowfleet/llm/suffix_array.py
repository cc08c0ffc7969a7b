"""Suffix array (SA-IS) and permuted longest common prefix (LCP) array construction for a bounded-size shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). The input text is
an array of signed integers, all positive except for a trailing 0 sentinel.
"""

import numpy as np

from slowfleet.llm.batches import sizes_to_offsets, local_positions
from slowfleet.scaling.python_tasks import register_pickle_by_value

# Minimum mean bucket size at which a vectorized scan is worth numpy's fixed overhead.
LARGE_BUCKET = 512
SYMBOLS_PER_COMPARISON = 1 << 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    approx_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    order = (np.cumsum(is_lms) - 1)[approx_order[is_lms[approx_order]]]
    lms_names = _name_lms_substrings(text, lms_positions, order)
    if lms_names.max() + 1 < len(lms_names):
        order = build_suffix_array(lms_names)
    return _induced_sort(text, is_s_type, lms_positions[order])


def compute_permuted_lcp(
    text: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, return its predecessor in the suffix array and their LCP length.

    If both suffixes are preceded by the same symbol, the LCP is the previous position's LCP minus
    one. Only the remaining (irreducible) positions need an explicit comparison.
    """
    positions = np.arange(len(text))
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    match_end = np.zeros_like(order)
    pending = np.flatnonzero(text[positions - 1] != text[predecessors - 1])
    matched_length = 0
    while len(pending):
        offsets = matched_length + np.arange(
            max(1, SYMBOLS_PER_COMPARISON // len(pending))
        )
        symbols, predecessor_symbols = (
            text.take(starts[:, None] + offsets, mode="clip")
            for starts in (pending, predecessors[pending])
        )
        mismatches = symbols != predecessor_symbols
        has_mismatch = mismatches.any(axis=1)
        match_end[pending[has_mismatch]] = (
            pending[has_mismatch]
            + matched_length
            + mismatches[has_mismatch].argmax(axis=1)
        )
        pending = pending[~has_mismatch]
        matched_length += len(offsets)
    return predecessors, np.maximum.accumulate(match_end) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Classify suffixes as S-type (True) or L-type (False). A run of equal symbols shares its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign each leftmost S-type (LMS) substring its dense rank in the sorted `order`."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    is_new = np.concatenate([[True], lengths[1:] != lengths[:-1]])
    candidates = np.flatnonzero(~is_new)
    substring_indices = np.repeat(candidates, lengths[candidates])
    offsets = local_positions(lengths[candidates])
    is_new[
        substring_indices[
            text[starts[substring_indices] + offsets]
            != text[starts[substring_indices - 1] + offsets]
        ]
    ] = True
    lms_names = np.empty(len(order), np.int32)
    lms_names[order] = np.cumsum(is_new) - 1
    return lms_names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """From the sorted LMS suffixes, induce L-type suffixes left to right, then S-type suffixes right to left."""
    sizes = np.bincount(text)
    lms_symbols = text[sorted_lms]
    # Empty slots hold suffix 0, which has no predecessor and therefore induces nothing.
    order = np.zeros(len(text), np.int64)
    free_slots = np.cumsum(sizes - np.bincount(lms_symbols, minlength=len(sizes)))
    order[free_slots[lms_symbols] + np.arange(len(sorted_lms))] = sorted_lms

    scan = (
        _scan_buckets
        if len(text) >= LARGE_BUCKET * np.count_nonzero(sizes)
        else _scan_suffixes
    )
    scan(order, np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1), sizes)
    scan(
        order[::-1],
        np.insert(np.where(is_s_type, len(sizes) - 1 - text, -1)[:-1], 0, -1),
        sizes[::-1],
    )
    return order


def _scan_suffixes(
    order: np.ndarray, bucket_before: np.ndarray, sizes: np.ndarray
) -> None:
    """For each suffix i in `order`, append suffix i - 1 to bucket `bucket_before[i]`, skipping entries of -1."""
    slots = order.tolist()
    buckets = bucket_before.tolist()
    heads = sizes_to_offsets(sizes).tolist()
    for suffix in slots:
        bucket = buckets[suffix]
        if bucket >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1
    order[:] = slots


def _scan_buckets(
    order: np.ndarray, bucket_before: np.ndarray, sizes: np.ndarray
) -> None:
    """Run a vectorized version of `_scan_suffixes` that processes all suffixes currently in a bucket at once."""
    bounds = sizes_to_offsets(sizes)
    heads = bounds[:-1].copy()
    for bucket in np.flatnonzero(sizes):
        start, end = bounds[bucket : bucket + 2]
        while start < end:
            stop = heads[bucket] if heads[bucket] > start else end
            suffixes = order[start:stop][bucket_before[order[start:stop]] >= 0]
            target_buckets = bucket_before[suffixes]
            counts = np.bincount(target_buckets, minlength=len(sizes))
            heads += counts
            slots = np.repeat(heads - np.cumsum(counts), counts) + np.arange(
                len(suffixes)
            )
            order[slots] = suffixes[np.argsort(target_buckets, kind="stable")] - 1
            start = stop


register_pickle_by_value(__name__)
