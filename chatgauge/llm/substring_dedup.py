"""Exact substring deduplication using suffix arrays.

A *window* is a substring of the minimum length within one document. Its *anchor* is its minimizer, the shorter
substring with the smallest hash, so equal windows have equal anchors and adjacent windows usually share one.
A *segment* is a run of consecutive windows with the same anchor.

1. Count anchors across the corpus. A window with a unique anchor cannot be a duplicate and is skipped.
2. Build a suffix array over each shard's remaining text. Longest common prefixes identify duplicates within the shard.
3. Shuffle each shard's first-occurrence windows by anchor, as segments. Shards emit segments in suffix order, and the
   receiving task merges these sorted runs by binary search. Among identical segments, all but the earliest are
   duplicates; distinct segments that share an anchor are compared with a final suffix array.
4. Shuffle the duplicate positions back to their shards and remove those spans.

Hashes are used only for candidate selection and partitioning; every match is verified on the bytes.

A hot anchor would cause skew, so its segments are partitioned by content hash instead. The distinct ones then repeat
step 3, one window at a time. For very large corpora, runs are first merged at hubs, so that no task receives segments
from every shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from chatgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    spans_to_mask,
    distinct,
    merge_spans,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    run_start_mask,
    to_span_array,
    sum_by,
    find_true_runs,
)
from chatgauge.llm.scratch import lasting
from chatgauge.llm.shards import (
    ShardingConfig,
    Shards,
    unpack_responses,
    pack_by_destination,
    assign_key_ranges,
    unpack,
)
from chatgauge.llm.suffix_arrays import (
    is_run_minimum,
    merge_runs,
    find_duplicate_windows,
)
from chatgauge.llm.tables import MAX_DOC_ID, pack_columns
from chatgauge.llm.texts import Columns, Texts, arrow_schema, as_table, hash_spans

HOT_ANCHOR_THRESHOLD = 1 << 14

_RESULT_SCHEMA = f"n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept binary"
# Each row holds either a sorted run of segments for a key range, or duplicate positions for a shard.
_SHUFFLE_SCHEMA = "key_range bigint, shard bigint, pieces binary, repeats binary"
_RUN_DTYPE = np.dtype([("start", np.uint32), ("windows", np.uint32)])

_POSITION_BATCH_SIZE = 1 << 15
_SEGMENT_BATCH_SIZE = 1 << 17
_POSITION_MASK = np.uint64((1 << 24) - 1)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    sharding: ShardingConfig = ShardingConfig(),
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then byte offset. Substrings never span documents, may overlap their earlier
    occurrence, and are matched against the original input. With ``whole_characters``, partially covered characters
    are retained, so the remaining text is valid UTF-8.

    Return every input row without ``text``, adding ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans of
    removed bytes) and ``kept`` (the remaining bytes). These replace any existing columns with the same names.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null ids sort last. Ties on id are
    broken by input order, so only one of a set of duplicate rows keeps its text. Empty input gives an empty result.
    Task memory scales with the shard size or the longest text, whichever is larger. Anchors that occur more than
    ``hot_anchor`` times are split across tasks. Neither ``sharding`` nor ``hot_anchor`` affects the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    packed = pack_columns(docs, without=result_schema.names)
    shards = Shards.of(packed, lasting, sharding)
    finder = _DuplicateWindowFinder(
        min_bytes, hot_anchor, shards.key_ranges, shards.hubs
    )
    schema = arrow_schema(_SHUFFLE_SCHEMA)

    def apply_merge_step(
        groups: GroupedData, step: Callable[[pa.Table], Iterator[Columns]]
    ) -> DataFrame:
        def merge_group(group):
            passthrough = group.filter(group["repeats"].is_valid())
            return pa.concat_tables(
                [as_table(columns, schema) for columns in (passthrough, *step(group))]
            )

        return groups.applyInArrow(merge_group, _SHUFFLE_SCHEMA)

    def remove_duplicates(
        _: int, rows: pa.Table, messages: pa.Table
    ) -> Iterator[Columns]:
        runs = unpack(messages["repeats"], _RUN_DTYPE)
        yield {"carried": rows["carried"]} | _remove_duplicate_spans(
            Texts.of(rows["text"]), runs, min_bytes, whole_characters
        )

    messages = shards.deliver(
        shards.totals(finder.tally), finder.within_shard, _SHUFFLE_SCHEMA
    )
    for _ in ("all pieces", "the windows of hot pieces"):
        if shards.hubs > 1:
            messages = apply_merge_step(
                messages.withColumn("hub", shards.hub).groupBy("hub", "key_range"),
                finder.at_hub,
            )
        messages = apply_merge_step(messages.groupBy("key_range"), finder.across_shards)
    duplicates = lasting(messages.select("shard", "repeats"))
    result = shards.deliver(
        duplicates,
        remove_duplicates,
        StructType([packed.schema["carried"], *result_schema]),
    )
    return result.select("carried.*", *result_schema.names)


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """The map and merge steps that find duplicate windows of ``length`` bytes."""

    length: int
    hot_anchor: int
    key_ranges: int
    hubs: int

    @property
    def anchor_length(self) -> int:
        return max(1, self.length // 3)

    @property
    def piece_width(self) -> int:
        """The maximum length of a segment in bytes."""
        return 2 * self.length - self.anchor_length

    @property
    def piece(self) -> np.dtype:
        """The dtype of a shuffled segment. The first two fields form the sort key; ``route`` is the partition key."""
        content_fields = [("bytes", np.uint8, self.piece_width), ("windows", ">u4")]
        source_fields = [
            ("doc_id", np.int64),
            ("shard", np.int64),
            ("start", np.uint32),
        ]
        return np.dtype(
            [*content_fields, ("route", np.uint64), ("hot", bool), *source_fields]
        )

    def tally(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct anchor hashes and their occurrence counts."""
        return np.unique(self._segments(Texts.of(docs["text"]))[2], return_counts=True)

    def _segments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor hash of each run of windows that share an anchor position."""
        changes, anchors = _anchor_changes(texts.data, self.length, self.anchor_length)
        window_ends = np.maximum(
            texts.offsets[:-1], texts.offsets[1:] - self.length + 1
        )
        bounds = distinct(np.concatenate([changes, texts.offsets, window_ends]))
        in_document = bounds[:-1] < window_ends[texts.rows_at(bounds[:-1])]
        starts = bounds[:-1][in_document]
        ends = bounds[1:][in_document]
        positions = anchors[np.searchsorted(changes, starts, "right") - 1]
        return (
            starts,
            ends,
            hash_spans(
                texts.data, positions, np.full(len(positions), self.anchor_length)
            ),
        )

    def within_shard(
        self, shard_id: int, docs: pa.Table, responses: pa.Table
    ) -> Iterator[Columns]:
        """Yield shard-local duplicates, then the other windows with non-unique anchors as sorted runs of segments."""
        texts = Texts.of(docs["text"])
        starts, ends, anchors = self._segments(texts)
        totals = unpack_responses(responses, np.uint32)[
            np.unique(anchors, return_inverse=True)[1]
        ]
        starts, ends, anchors, is_hot = (
            values[totals > 1]
            for values in (starts, ends, anchors, totals > self.hot_anchor)
        )

        # From here on, positions index only the candidate segments' bytes; ``shard_offsets`` maps them back.
        _, *spans = merge_spans(np.zeros_like(starts), starts, ends + self.length - 1)
        shard_offsets = np.flatnonzero(spans_to_mask(*spans, len(texts.data))).astype(
            np.uint32
        )
        data = texts.data[shard_offsets]
        starts, ends = np.searchsorted(
            shard_offsets, np.array([starts, ends], np.uint32)
        )
        is_candidate = spans_to_mask(starts, ends, len(data))
        is_duplicate, ranks = find_duplicate_windows(data, is_candidate, self.length)
        run_starts, run_ends = find_true_runs(is_duplicate)
        yield self._post_repeats(
            np.full(len(run_starts), shard_id),
            shard_offsets[run_starts],
            run_ends - run_starts,
        )

        is_first = is_candidate & ~is_duplicate
        is_boundary = np.append(run_start_mask(is_first), True)
        is_boundary[starts] = True
        bounds = np.flatnonzero(is_boundary)
        positions = bounds[:-1][is_first[bounds[:-1]]]
        n_windows = np.diff(bounds)[is_first[bounds[:-1]]]
        doc_ids = docs["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        for pos, segments in self._sorted_pieces(data, ranks, positions, n_windows):
            anchor_idx = np.searchsorted(starts, pos, "right") - 1
            segments["doc_id"], segments["shard"], segments["start"] = (
                doc_ids[texts.rows_at(shard_offsets[pos])],
                shard_id,
                shard_offsets[pos],
            )
            segments["hot"], segments["route"] = is_hot[anchor_idx], np.where(
                is_hot[anchor_idx], segments["route"], anchors[anchor_idx]
            )
            yield _partition_segments(segments, self.key_ranges)

    def _sorted_pieces(
        self,
        data: np.ndarray,
        ranks: np.ndarray,
        positions: np.ndarray,
        n_windows: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of start positions and their segments, in suffix order and keyed by content hash."""
        padded = sliding_window_view(
            np.append(data, np.zeros(self.piece_width, np.uint8)), self.piece_width
        )
        suffix_order = np.argsort(ranks[positions])
        for offset in range(0, len(positions), _SEGMENT_BATCH_SIZE):
            batch = suffix_order[offset : offset + _SEGMENT_BATCH_SIZE]
            segments = np.zeros(len(batch), self.piece)
            segments["windows"] = n_windows[batch]
            segments["bytes"] = padded[positions[batch]] * self._occupied(segments)
            segments["route"] = hash_spans(
                data, positions[batch], n_windows[batch] + self.length - 1
            )
            yield positions[batch], segments

    def _occupied(self, segments: np.ndarray) -> np.ndarray:
        return np.arange(self.piece_width, dtype=np.uint32) < segments["windows"][
            :, None
        ] + (self.length - 1)

    def _post_repeats(
        self, shard_ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> Columns:
        """Pack runs of duplicate windows by shard. They pass through later merges, spread across all key ranges."""
        runs = np.empty(len(starts), _RUN_DTYPE)
        runs["start"], runs["windows"] = starts, n_windows
        order = np.lexsort((starts, shard_ids))
        destinations, packed = pack_by_destination(runs[order], shard_ids[order])
        range_ids = assign_key_ranges(
            mix64(destinations.view(np.uint64)), self.key_ranges * self.hubs
        )
        return {
            "key_range": range_ids,
            "shard": destinations,
            "pieces": pa.nulls(len(destinations)),
            "repeats": packed,
        }

    def _merge(self, messages: pa.Table) -> tuple[np.ndarray, Columns]:
        """Merge sorted runs. Return the first occurrence of each segment, in order, and messages for the duplicates."""
        runs = list(
            map(
                zstandard.ZstdDecompressor().decompress,
                messages["pieces"].drop_null().to_pylist(),
            )
        )
        segments = np.frombuffer(b"".join(runs), self.piece)
        keys = segments.getfield(f"S{self.piece_width + 4}")
        order = merge_runs(
            keys, lengths_to_offsets([len(run) // self.piece.itemsize for run in runs])
        )
        is_first = is_run_minimum(
            np.argsort(_argsort_by_position(segments))[order],
            run_start_mask(keys[order]),
        )
        duplicate_fields = (
            segments[name][order[~is_first]] for name in ("shard", "start", "windows")
        )
        return segments[order[is_first]], self._post_repeats(*duplicate_fields)

    def at_hub(self, messages: pa.Table) -> Iterator[Columns]:
        """Deduplicate the segments from a group of shards, and repartition the rest into narrower key ranges."""
        unique_segments, duplicates = self._merge(messages)
        yield duplicates
        yield _partition_segments(unique_segments, self.key_ranges * self.hubs)

    def across_shards(self, messages: pa.Table) -> Iterator[Columns]:
        """Deduplicate a key range's segments, then windows sharing an anchor. Repartition the remaining hot windows."""
        unique_segments, duplicates = self._merge(messages)
        yield duplicates
        _, group_ids, group_sizes = np.unique(
            unique_segments["route"], return_inverse=True, return_counts=True
        )
        candidates = unique_segments[
            (group_sizes[group_ids] > 1) | unique_segments["hot"]
        ]
        candidates = candidates[_argsort_by_position(candidates)]
        texts = Texts(
            candidates["bytes"][self._occupied(candidates)],
            lengths_to_offsets(candidates["windows"] + (self.length - 1)),
        )
        is_candidate = spans_to_mask(
            texts.offsets[:-1],
            texts.offsets[:-1] + candidates["windows"],
            len(texts.data),
        )
        is_duplicate, ranks = find_duplicate_windows(
            texts.data, is_candidate, self.length
        )

        def locate_source(
            positions: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            indices = texts.rows_at(positions)
            shard_offsets = (
                candidates["start"][indices] + positions - texts.offsets[indices]
            )
            return (
                candidates["doc_id"][indices],
                candidates["shard"][indices],
                shard_offsets,
            )

        starts, ends = find_true_runs(is_duplicate)
        yield self._post_repeats(*locate_source(starts)[1:], ends - starts)
        hot_positions = np.flatnonzero(
            is_candidate & ~is_duplicate & np.repeat(candidates["hot"], texts.lengths)
        )
        for pos, segments in self._sorted_pieces(
            texts.data, ranks, hot_positions, np.ones_like(hot_positions)
        ):
            segments["doc_id"], segments["shard"], segments["start"] = locate_source(
                pos
            )
            yield _partition_segments(segments, self.key_ranges)


def _argsort_by_position(segments: np.ndarray) -> np.ndarray:
    return np.lexsort((segments["start"], segments["shard"], segments["doc_id"]))


def _partition_segments(segments: np.ndarray, n_ranges: int) -> Columns:
    """Partition sorted segments by ``route`` into one compressed run per key range."""
    destinations = assign_key_ranges(segments["route"], n_ranges)
    order = np.argsort(destinations, kind="stable")
    range_ids, packed = pack_by_destination(segments[order], destinations[order])
    runs = list(map(zstandard.ZstdCompressor(level=1).compress, packed.to_pylist()))
    return {
        "key_range": range_ids,
        "shard": segments["shard"][: len(range_ids)],
        "pieces": runs,
        "repeats": pa.nulls(len(range_ids)),
    }


def _anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor moves, and its new positions. Ties go to the leftmost anchor."""
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - length + 1, _POSITION_BATCH_SIZE):
        chunk = data[start : start + _POSITION_BATCH_SIZE + length - 1]
        width = min(8, anchor_length)
        hashes = (
            sliding_uint64(chunk)[: len(chunk) - width + 1] & np.uint64(256**width - 1)
        ) * GOLDEN_RATIO_64
        for shift in _doubling_shifts(width, anchor_length):
            hashes = (
                (hashes ^ (hashes >> 29))[:-shift] + hashes[shift:]
            ) * GOLDEN_RATIO_64
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        changed = np.flatnonzero(run_start_mask(minimizers))
        changes.append(start + changed)
        anchors.append(start + (minimizers[changed] & _POSITION_MASK).view(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    changed = run_start_mask(anchors)
    return changes[changed], anchors[changed]


def _doubling_shifts(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``width`` to ``target`` by repeated doubling."""
    while width < target:
        yield min(width, target - width)
        width *= 2


def _remove_duplicate_spans(
    texts: Texts, runs: np.ndarray, length: int, whole_characters: bool
) -> dict:
    """Remove the duplicate windows in ``runs`` from a shard's texts and return the result columns."""
    starts = runs["start"].astype(np.int64)
    rows, starts, ends = merge_spans(
        texts.rows_at(starts), starts, starts + runs["windows"] + length - 1
    )
    if whole_characters:
        is_continuation_byte = np.append(texts.data >> 6 == 0b10, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation_byte[starts],
                ends - is_continuation_byte[ends],
            )
        rows, starts, ends = [values[starts < ends] for values in (rows, starts, ends)]
    n_removed = sum_by(rows, ends - starts, len(texts))
    deduplicated = Texts(
        texts.data[~spans_to_mask(starts, ends, len(texts.data))],
        lengths_to_offsets(texts.lengths - n_removed),
    )
    spans = to_span_array(rows, starts, ends, texts.offsets)
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed": spans,
        "kept": deduplicated.to_arrow(),
    }
