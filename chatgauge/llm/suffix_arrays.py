"""Suffix arrays and longest common prefix (LCP) arrays over a shard's bytes, and merging of sorted runs."""

from __future__ import annotations

import numpy as np

from chatgauge.llm.arrays import sliding_uint64, run_start_mask

_INITIAL_DEPTH = 7
_COMPARISON_BATCH_SIZE = 1 << 17


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, the rank of the suffix at each position.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes that share their first
    ``depth`` bytes form a group. Sorting a group by the ranks of the suffixes ``depth`` bytes later doubles the
    depth, and singleton groups are skipped in later iterations.
    """
    size = len(data)
    # Sort by the first seven bytes, then by prefix length, so that a suffix sorts before its zero-padded extensions.
    keys = sliding_uint64(data)[:size].byteswap() | np.uint64(0xFF)
    keys[-_INITIAL_DEPTH:] -= np.arange(_INITIAL_DEPTH, dtype=np.uint64)[
        max(0, _INITIAL_DEPTH - size) :
    ]
    order = np.argsort(keys).astype(np.int32)
    is_group_start = run_start_mask(keys[order])
    ranks = np.full(size + 1, -1, np.int32)
    active_indices = np.arange(size, dtype=np.int32)
    depth = _INITIAL_DEPTH
    while len(active_indices):
        ranks[order[active_indices]] = np.maximum.accumulate(
            active_indices * is_group_start
        )
        active_indices = active_indices[~(is_group_start & np.roll(is_group_start, -1))]
        suffixes = order[active_indices]
        keys = (ranks[suffixes].astype(np.int64) << 32) + ranks[depth:][suffixes]
        permutation = np.argsort(keys, kind="stable")
        order[active_indices], is_group_start = suffixes[permutation], run_start_mask(
            keys[permutation]
        )
        depth *= 2
    return order, ranks[:size]


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix array entry and its predecessor.

    As in Kasai et al. (2001), suffixes are processed in text order, where match end positions never decrease. If a
    suffix and its predecessor are just the previous pair without a shared first byte, the match end is reused, so
    bytes are compared only where the predecessor changes.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    needs_comparison = np.ones(size, bool)
    needs_comparison[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        data[:-1] != data.take(predecessors[:-1], mode="clip")
    )
    words = sliding_uint64(data)
    ends = np.zeros(size, np.int32)
    for start in range(0, size, _COMPARISON_BATCH_SIZE):
        positions = start + np.flatnonzero(
            needs_comparison[start : start + _COMPARISON_BATCH_SIZE]
        )
        ends[positions] = positions + _match_lengths(
            words, positions, predecessors[positions]
        )
    return np.maximum.accumulate(ends)[order] - order


def _match_lengths(
    words: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the match length in bytes for each pair of positions, comparing 64-bit words in growing strides."""
    size = len(words) - 1
    limits = size - np.maximum(left_starts, right_starts)
    lengths, active_pairs, stride = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + 8 * np.arange(stride)
        left, right = (
            words[np.minimum(starts[active_pairs, None] + offsets, size)]
            for starts in (left_starts, right_starts)
        )
        differences = left ^ right
        is_mismatch = differences != 0
        has_mismatch = is_mismatch.any(axis=1)
        word_idx = np.where(has_mismatch, is_mismatch.argmax(axis=1), stride - 1)
        bits = differences[np.arange(len(word_idx)), word_idx]
        lengths[active_pairs] += (
            8 * word_idx + np.bitwise_count(~bits & (bits - np.uint64(1))) // 8
        )
        active_pairs = active_pairs[
            ~has_mismatch & (lengths[active_pairs] < limits[active_pairs])
        ]
        stride = min(2 * stride, _COMPARISON_BATCH_SIZE // max(1, len(active_pairs)))
    return np.minimum(lengths, limits)


def find_duplicate_windows(
    data: np.ndarray, is_candidate: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of candidate ``length``-byte windows that duplicate an earlier candidate, and the suffix ranks."""
    order, ranks = suffix_array(data)
    group_ids = np.cumsum(lcp_array(data, order) < length, dtype=np.int32)
    suffix_mask = is_candidate[order]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[order[suffix_mask]] = ~is_run_minimum(
        order[suffix_mask], run_start_mask(group_ids[suffix_mask])
    )
    return is_duplicate, ranks


def is_run_minimum(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the minimum of their run."""
    starts = np.flatnonzero(is_run_start)
    return values == np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def merge_runs(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, merging its presorted runs pairwise by binary search."""
    runs = np.split(np.arange(len(keys)), offsets[1:-1])
    while len(runs) > 1:
        pairs = zip(runs[::2], runs[1::2])
        merged = [
            np.insert(left, np.searchsorted(keys[left], keys[right]), right)
            for left, right in pairs
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]
