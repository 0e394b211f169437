"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles with their positions. A document span that contains
``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them. Only that many, the
rarest in the corpus, are joined with the document shingles. Each match determines a candidate position for the window;
if the window fits within the document there, containment is verified against the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from chatgauge.frames import union_all
from chatgauge.llm.arrays import (
    SPANS_TYPE,
    HashIndex,
    distinct,
    distinct_pairs,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    to_span_array,
)
from chatgauge.llm.scratch import lasting, scratch
from chatgauge.llm.texts import ALPHANUMERIC, Columns, Texts, Words, annotate

BLOCK_BYTES = 16 << 20

_CONTAMINATION_SCHEMA = f"n_words bigint, hits {SPANS_TYPE}, item_ids array<string>"
_CANDIDATE_BATCH_SIZE = 1 << 15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each ``text`` for all windows of ``window_words`` consecutive words from a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window_words`` forms a single window. A window matches where at least a ``min_containment`` fraction of its
    shingles appear at the same relative positions; 1 requires a word-for-word match.

    Adds ``n_words``, ``hits`` (merged spans of matched words), ``n_hit`` (their total length), ``item_ids`` (sorted
    distinct ids of matched items, as strings) and ``contaminated``, overwriting columns of the same names.

    Null and empty texts have no words, in both documents and items. Items with a null id are matched but omitted from
    ``item_ids``, and duplicate items count once. All documents are kept, including duplicates. An empty benchmark
    produces no hits, and an empty corpus gives an empty result.

    The benchmark is sent to tasks in blocks of at most ``block_bytes`` of text, unless a single item exceeds that.
    Each block costs two corpus scans. With a single block, documents are not shuffled.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")

    def search_block(df: DataFrame, items: pa.Table) -> DataFrame:
        window_index = _WindowIndex(items, window_words, shingle_words, min_containment)
        window_index.choose_prefixes(_corpus_frequencies(docs, window_index))
        return annotate(df, window_index.search, _CONTAMINATION_SCHEMA)

    first_block, *other_blocks = _partition_benchmark(benchmark, block_bytes)
    annotated = search_block(docs, first_block.toArrow())
    if other_blocks:
        with scratch(docs.sparkSession) as store:
            digest = sha2("text", 256).alias("digest")
            hit_dfs = (
                search_block(docs.select("text"), block.toArrow()).filter(
                    "size(hits) > 0"
                )
                for block in other_blocks
            )
            stored_dfs = [
                store(df.select(digest, "hits", "item_ids").distinct())
                for df in hit_dfs
            ]
            agg_exprs = (
                flatten(collect_list(name)).alias(name) for name in ("hits", "item_ids")
            )
            annotated = _merge_hits(
                annotated,
                lasting(union_all(stored_dfs).groupBy("digest").agg(*agg_exprs)),
            )
    n_hit = aggregate(
        "hits",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated.withColumns({"n_hit": n_hit, "contaminated": F.size("hits") > 0})


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate items and hash-partition them into blocks that fit in ``block_bytes`` or hold a single item."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        size = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        multi_item_blocks = (
            items.groupBy(block_id)
            .agg(size.alias("size"), count("*").alias("items"))
            .filter("items > 1")
        )
        max_size = multi_item_blocks.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * max_size / block_bytes)


def _merge_hits(annotated: DataFrame, extra_hits: DataFrame) -> DataFrame:
    """Merge ``extra_hits`` into each document's ``hits`` and ``item_ids``, joining on the text digest."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = array(last.withField("end", greatest(last["end"], span["end"])))
        merged = concat(F.slice(spans, 1, F.size(spans) - 1), extended)
        return when(span["start"] <= last["end"], merged).otherwise(
            concat(spans, array(span))
        )

    def union_sorted(name: str) -> Column:
        return array_sort(
            coalesce(array_union(col("row")[name], name), col("row")[name])
        )

    joined = annotated.select(
        struct("*").alias("row"), sha2("text", 256).alias("digest")
    ).join(extra_hits, "digest", "left")
    hits = aggregate(union_sorted("hits"), array().cast(SPANS_TYPE), merge_span)
    row = (
        col("row")
        .withField("hits", hits)
        .withField("item_ids", union_sorted("item_ids"))
    )
    return joined.select(row.alias("row")).select("row.*")


def _corpus_frequencies(docs: DataFrame, window_index: _WindowIndex) -> np.ndarray:
    """Count each indexed shingle across the corpus. Each task emits one partial count per shingle it sees."""
    index = window_index.index
    sizes = window_index.sizes_in_use

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.hashes), np.int64)
        for batch in batches:
            for chunk in Texts.of(batch.column(0)).chunks():
                words = Words(chunk, ALPHANUMERIC)
                for size in sizes:
                    np.add.at(counts, index.find(words.shingles(size)[1])[1], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(len(index.hashes), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return frequencies


class _WindowIndex:
    """Inverted index from shingles to a benchmark block's distinct windows, for prefix-filtered document search."""

    def __init__(
        self,
        items: pa.Table,
        window_words: int,
        shingle_words: int,
        min_containment: float,
    ):
        items = items.sort_by("item_id")
        self.words = Words(Texts.of(items["text"]), ALPHANUMERIC)
        self.steps = np.arange(window_words, dtype=np.int32)
        counts = np.maximum(self.words.counts - window_words + 1, self.words.counts > 0)
        item_rows = segment_ids(counts)
        starts = concat_ranges(self.words.offsets[:-1], counts).astype(np.int32)
        lengths = np.minimum(self.words.counts, window_words)[item_rows]

        word_ids = (
            self.words.spelling(np.arange(len(self.words.hashes)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        padded_ids = np.where(
            self.steps < lengths[:, None],
            word_ids.take(starts[:, None] + self.steps, mode="clip"),
            -1,
        )
        window_keys = padded_ids.view(f"V{4 * window_words}").ravel()
        _, unique_idx, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        self.firsts = starts[unique_idx]
        self.lengths = lengths[unique_idx]

        dict_encoded = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = dict_encoded.dictionary
        item_codes = dict_encoded.indices.fill_null(-1).to_numpy()[item_rows]
        windows, self.items = distinct_pairs(
            window_ids[item_codes >= 0], item_codes[item_codes >= 0]
        )
        self.item_offsets = lengths_to_offsets(
            np.bincount(windows, minlength=len(unique_idx))
        )

        self.shingle_sizes = np.minimum(self.lengths, shingle_words)
        self.sizes_in_use = distinct(self.shingle_sizes)
        self.set_sizes = self.lengths - self.shingle_sizes + 1
        self.needed = np.maximum(
            1, np.ceil(np.round(min_containment * self.set_sizes, 9))
        ).astype(np.int64)
        self._index_postings(
            segment_ids(self.set_sizes), concat_ranges(0, self.set_sizes)
        )

    def _index_postings(self, windows: np.ndarray, positions: np.ndarray) -> None:
        """Build posting lists, keyed by shingle hash, for the given (window, position) pairs."""
        hashes = np.zeros(len(windows), np.uint64)
        for size in self.sizes_in_use:
            starts, shingle_hashes = self.words.shingles(size)
            mask = self.shingle_sizes[windows] == size
            hashes[mask] = shingle_hashes[
                np.searchsorted(starts, self.firsts[windows[mask]] + positions[mask])
            ]
        order = np.argsort(hashes)
        shingles, counts = np.unique(hashes, return_counts=True)
        self.index, self.posting_offsets = HashIndex(shingles), lengths_to_offsets(
            counts
        )
        self.windows, self.positions = windows[order].astype(np.int32), positions[
            order
        ].astype(np.int32)

    def choose_prefixes(self, frequencies: np.ndarray) -> None:
        """Prune the index to each window's rarest shingles, keeping enough that any match contains at least one."""
        order = np.lexsort(
            (np.repeat(frequencies, np.diff(self.posting_offsets)), self.windows)
        )
        prefixes = order[
            concat_ranges(
                lengths_to_offsets(self.set_sizes)[:-1],
                self.set_sizes - self.needed + 1,
            )
        ]
        self._index_postings(self.windows[prefixes], self.positions[prefixes])

    def search(self, texts: Texts) -> Columns:
        """Return the ``n_words``, ``hits`` and ``item_ids`` columns for a batch of documents."""
        words = Words(texts, ALPHANUMERIC)
        empty = np.zeros((2, 0), np.int64)
        starts, windows = np.concatenate(
            [empty, *(self._verify(words, *batch) for batch in self._join(words))],
            axis=1,
        )
        rows = words.rows[starts]
        hits = to_span_array(
            *merge_spans(rows, starts, starts + self.lengths[windows]), words.offsets
        )
        rows, windows = distinct_pairs(rows, windows)
        counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        rows, items = distinct_pairs(
            np.repeat(rows, counts),
            self.items[concat_ranges(self.item_offsets[windows], counts)],
        )
        item_ids = to_list_array(rows, self.item_ids.take(items), len(texts))
        return {"n_words": words.counts, "hits": hits, "item_ids": item_ids}

    def _join(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate (start position, window) pairs from prefix shingle matches."""
        for size in self.sizes_in_use:
            shingle_starts, hashes = words.shingles(size)
            matched, shingles = self.index.find(hashes)
            counts = self.posting_offsets[shingles + 1] - self.posting_offsets[shingles]
            for batch in slice_by_weight(counts, _CANDIDATE_BATCH_SIZE):
                postings = concat_ranges(
                    self.posting_offsets[shingles[batch]], counts[batch]
                )
                positions = np.repeat(shingle_starts[matched[batch]], counts[batch])
                windows = self.windows[postings]
                rows = words.rows[positions]
                starts = positions - self.positions[postings]
                in_bounds = (starts >= words.offsets[rows]) & (
                    starts + self.lengths[windows] <= words.offsets[rows + 1]
                )
                yield distinct_pairs(starts[in_bounds], windows[in_bounds])

    def _verify(
        self, words: Words, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return candidates that meet the containment threshold, comparing word text to rule out hash collisions."""
        doc_positions = starts[:, None] + self.steps
        item_positions = self.firsts[windows, None] + self.steps
        in_window = self.steps < self.lengths[windows, None]
        hash_match = in_window & (
            words.hashes.take(doc_positions, mode="clip")
            == self.words.hashes.take(item_positions, mode="clip")
        )
        exact_match = np.zeros_like(hash_match)
        exact_match[hash_match] = np.asarray(
            pc.equal(
                words.spelling(doc_positions[hash_match]),
                self.words.spelling(item_positions[hash_match]),
            )
        )
        run_lengths = self.steps - np.maximum.accumulate(
            np.where(exact_match, -1, self.steps), axis=1
        )
        is_contained = (run_lengths >= self.shingle_sizes[windows, None]).sum(
            axis=1
        ) >= self.needed[windows]
        return np.array([starts[is_contained], windows[is_contained]])
