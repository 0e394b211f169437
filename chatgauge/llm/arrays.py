"""NumPy utilities for ragged arrays: runs, ranges and hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset from 0 to ``len(data)`` inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two index arrays, sorted by ``major`` and then ``minor``."""
    packed = distinct(major.astype(np.int64) << 32 | minor)
    return packed >> 32, packed & 0xFFFFFFFF


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, non-overlapping spans to a boolean mask of length ``size``."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Offsets are global, not relative to the row."""
    order = np.argsort(starts, kind="stable")
    row_ids = row_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = run_start_mask(row_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return row_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum ``values`` by group, preserving their dtype."""
    sums = np.zeros(num_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized element gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.Array:
    """Build an Arrow list array with one list per row. The values must be sorted by row."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_ids, np.arange(num_rows + 1)), pa.int32()), values
    )


def to_span_array(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from sorted spans, converting global offsets to row-relative ones."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    return to_list_array(row_ids, spans, len(offsets) - 1)


class HashIndex:
    """Index over sorted distinct hashes, optimized for misses. A bitmap prefilter avoids most binary searches."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._shift = 64 - min(24, max(12, len(hashes).bit_length() + 5))
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and their positions in ``hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, probes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]
