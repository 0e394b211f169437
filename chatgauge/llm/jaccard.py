"""Exact Jaccard similarity join on word shingles, using a blocked sparse product of the document-shingle matrix.

The pairwise intersection sizes are the entries of ``A @ A.T``. Bounds derived from the set sizes prune most of that
product. With threshold ``t``, a set of size ``n`` must share at least ``ceil(t * n)`` shingles with any match:

1. Pruning: columns with a single entry add to no overlap, so they are dropped, as are rows left with too few entries.
2. Deduplication and blocking: rows that are identical after pruning and had the same size are merged. This covers
   exact duplicates and templated pages that differ only in unique words. The remaining rows are grouped into blocks
   of bounded size, keeping similar rows together.
3. Prefix and length filtering: two matching rows share a column among the ``n - ceil(t * n) + 1`` rarest of each (the
   prefix). Only block pairs with such a column, and with sizes within a factor ``t``, become tiles. As a result, a
   boilerplate line found in a third of all documents does not blow up the join.
4. Verification: each tile is multiplied in one task, which returns a link count and one spanning-star edge per row
   instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chatgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_pairs,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sum_by,
)
from chatgauge.llm.components import connected_components
from chatgauge.llm.scratch import Store, lasting, scratch
from chatgauge.llm.shards import (
    ShardingConfig,
    Shards,
    unpack_responses,
    global_row_ids,
)
from chatgauge.llm.tables import MAX_DOC_ID, pack_columns, unpack_columns
from chatgauge.llm.texts import NON_SPACE, Columns, Texts, Words, arrow_schema, as_table

BLOCK_ROWS = 512

# A block holds fewer rows if they have more entries than this.
_TYPICAL_ROW_ENTRIES = 512
# Approximate speedup per multiplication of a dense product over a sparse one.
_DENSE_SPEEDUP = 256
_PANEL_CELLS = 1 << 20

_NODE_TYPE = "struct<doc_id: bigint, row: bigint>"
_ROW_SCHEMA = (
    "shard bigint, row bigint, doc_id bigint, n_shingles bigint, set_key binary, "
    "anchor bigint, twins_link boolean, rarest array<bigint>, entries binary"
)
_TILE_EDGE_SCHEMA = f"node {_NODE_TYPE}, other {_NODE_TYPE}, n_links bigint"

SparseEntries = tuple[np.ndarray, np.ndarray]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sharding: ShardingConfig = ShardingConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words yields a
    single shingle of all its words. Shingles are compared by 64-bit hash.

    Returns, for every row: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in its connected component,
    including its own; and ``n_links``, the number of other rows directly linked to it.

    Null, empty and blank texts have no shingles and no links. Duplicate rows are separate documents, linked to each
    other. Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns an empty result. Memory per task scales with the shard size or
    the longest text, whichever is larger.
    """
    with scratch(docs.sparkSession) as store:
        shards = Shards.of(
            docs.select(col("doc_id").cast("bigint"), "text"), store, sharding
        )
        components = _assign_components(
            shards, shingle_words, _to_fraction(threshold), block_rows, store
        )
        return lasting(
            components.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sharding: ShardingConfig = ShardingConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Duplicate rows are reduced to one. Texts without words have no links, so they are all kept.
    """
    packed = pack_columns(docs)
    shards = Shards.of(packed, lasting, sharding)
    with scratch(docs.sparkSession) as store:
        components = _assign_components(
            shards, shingle_words, _to_fraction(threshold), block_rows, store
        )
        duplicates = lasting(components.filter("NOT is_first").select("shard", "row"))

    def filter_shard(
        shard_id: int, rows: pa.Table, shard_duplicates: pa.Table
    ) -> Iterator[pa.Table]:
        yield rows.filter(
            ~np.isin(
                global_row_ids(shard_id, len(rows)), shard_duplicates["row"].to_numpy()
            )
        )

    return unpack_columns(shards.deliver(duplicates, filter_shard, packed.schema), docs)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _assign_components(
    shards: Shards,
    shingle_words: int,
    threshold: Fraction,
    block_rows: int,
    store: Store,
) -> DataFrame:
    """Return every row with its component id, its link count and whether it is the first in its component."""

    def count_shingles(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, (_, columns) = _build_incidence_matrix(
            Texts.of(docs["text"]), shingle_words
        )
        return shingles, np.bincount(columns)

    def build_pruned_rows(
        shard_id: int, docs: pa.Table, responses: pa.Table
    ) -> Iterator[Columns]:
        shingles, entries = _build_incidence_matrix(
            Texts.of(docs["text"]), shingle_words
        )
        ids = {
            "shard": np.full(len(docs), shard_id),
            "row": global_row_ids(shard_id, len(docs)),
            "doc_id": docs["doc_id"],
        }
        yield ids | _prune_entries(
            shingles,
            entries,
            unpack_responses(responses, np.uint32).astype(np.int64),
            len(docs),
            threshold,
        )

    node = struct(coalesce("doc_id", lit(MAX_DOC_ID)).alias("doc_id"), "row")
    rows = store(
        shards.deliver(shards.totals(count_shingles), build_pruned_rows, _ROW_SCHEMA)
    )
    rows_by_set = rows.filter("anchor IS NOT NULL").groupBy(
        "set_key", "n_shingles", "anchor", "twins_link"
    )
    distinct_sets = store(
        rows_by_set.agg(F.min(node).alias("node"), count("*").alias("copies"))
    )
    matrix = store(
        _assign_blocks(distinct_sets, block_rows, store).join(
            rows.select("row", "rarest", "entries"), "row"
        )
    )
    edges = store(
        _multiply_tiles(matrix, _find_candidate_tiles(matrix, threshold), threshold)
    )
    roots = connected_components(
        edges.filter("other != node").select("node", "other"), store
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("degree"))
    n_links = expr("nvl(degree, 0) + if(twins_link, copies - 1, 0)")
    linked_sets = (
        distinct_sets.join(degrees, "node", "left")
        .withColumn("n_links", n_links)
        .filter("n_links > 0")
    )
    assignments = linked_sets.join(roots, "node", "left").selectExpr(
        "set_key", "nvl(root, node) AS root", "n_links"
    )
    return rows.join(store(assignments), "set_key", "left").selectExpr(
        "shard",
        "row",
        "doc_id",
        "n_shingles",
        f"nvl(nullif(root.doc_id, {MAX_DOC_ID}), doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(root.row, row) = row AS is_first",
    )


def _build_incidence_matrix(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, SparseEntries]:
    """Return the sorted distinct shingle hashes and the row and column indices of the document-shingle matrix."""
    rows, hashes, row_offset = [], [], 0
    for chunk in texts.chunks():
        words = Words(chunk, NON_SPACE)
        shingle_starts, shingle_hashes = words.shingles(shingle_words)
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
        short_hashes = np.zeros(len(short_rows), np.uint64)
        for i in range(shingle_words - 1):
            mask = words.counts[short_rows] > i
            short_hashes[mask] = (
                short_hashes[mask] * GOLDEN_RATIO_64
                + words.hashes[words.offsets[short_rows[mask]] + i]
            )
        rows += [row_offset + words.rows[shingle_starts], row_offset + short_rows]
        hashes += [shingle_hashes, mix64(short_hashes)]
        row_offset += len(chunk)
    shingles, columns = np.unique(np.concatenate(hashes), return_inverse=True)
    return shingles, distinct_pairs(np.concatenate(rows), columns)


def _prune_entries(
    shingles: np.ndarray,
    entries: SparseEntries,
    doc_freqs: np.ndarray,
    n_rows: int,
    threshold: Fraction,
) -> dict:
    """Prune the matrix to shared shingles, keeping entries only for rows that can still reach the threshold.

    Rows with the same 128-bit ``set_key`` have the same size and shared entries, and therefore the same matches.
    """
    rows, columns = entries
    sizes = np.bincount(rows, minlength=n_rows)
    is_shared = doc_freqs[columns] > 1
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(rows[is_shared], minlength=n_rows)
    slack = n_shared - min_overlap
    is_candidate = (slack >= 0) & (sizes > 0)
    key_hashes = shingles[columns] * (is_shared | ~is_candidate[rows])
    set_keys = np.column_stack(
        [
            sum_by(rows, key_hashes, n_rows),
            sum_by(rows, mix64(key_hashes), n_rows) + sizes.view(np.uint64),
        ]
    )

    entry_idx = np.flatnonzero(is_shared & is_candidate[rows])
    entry_idx = entry_idx[
        np.argsort(rows[entry_idx] << 32 | doc_freqs[columns[entry_idx]], kind="stable")
    ]
    rows = rows[entry_idx]
    hashes = shingles[columns[entry_idx]].view(np.int64)
    entry_freqs = doc_freqs[columns[entry_idx]]
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    in_prefix = np.arange(len(rows)) - offsets[rows] <= slack[rows]

    # The anchor is the blocking key: near-duplicates usually share their minimum hash. Exclude shingles much rarer
    # (edits) or much more common (boilerplate) than the last prefix shingle, as either would split a cluster.
    cutoff_freqs = entry_freqs[offsets[rows] + slack[rows]]
    near_cutoff = (2 * entry_freqs >= cutoff_freqs) & (entry_freqs <= 2 * cutoff_freqs)
    anchors = np.full(n_rows, np.iinfo(np.int64).max)
    np.minimum.at(anchors, rows[near_cutoff], hashes[near_cutoff])
    return {
        "n_shingles": sizes,
        "set_key": Texts(
            set_keys.view(np.uint8).ravel(), 16 * np.arange(n_rows + 1)
        ).to_arrow(),
        "anchor": pa.array(anchors, mask=~is_candidate),
        "twins_link": n_shared * threshold.denominator
        >= (2 * sizes - n_shared) * threshold.numerator,
        "rarest": to_list_array(rows[in_prefix], hashes[in_prefix], n_rows),
        "entries": Texts(hashes.view(np.uint8), 8 * offsets).to_arrow(),
    }


def _assign_blocks(
    distinct_sets: DataFrame, block_rows: int, store: Store
) -> DataFrame:
    """Assign sets to blocks by anchor, salting skewed anchors across as many blocks as they need."""
    load = F.sum(greatest("n_shingles", lit(_TYPICAL_ROW_ENTRIES))) / (
        block_rows * _TYPICAL_ROW_ENTRIES
    )
    skewed_anchors = store(
        distinct_sets.groupBy("anchor")
        .agg(ceil(load).alias("parts"))
        .filter("parts > 1")
    )
    block = xxhash64(
        "anchor", pmod(xxhash64("set_key"), coalesce("parts", lit(1)))
    ).alias("block")
    return distinct_sets.join(skewed_anchors, "anchor", "left").select(
        block, "node", "node.row", "n_shingles", "copies"
    )


def _find_candidate_tiles(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs, with ``left <= right``, that pass the prefix and length filters."""

    def passes_length_filter(side: str, other: str) -> Column:
        return (
            col(f"{side}.largest") * threshold.denominator
            >= col(f"{other}.smallest") * threshold.numerator
        )

    postings = matrix.select(
        explode("rarest").alias("shingle"), "block", "n_shingles"
    ).groupBy("shingle", "block")
    size_bounds = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
        "largest"
    )
    prefix_index = postings.agg(*size_bounds, count("*").alias("holders"))
    has_row_pair = expr(
        "a.block < b.block OR a.block = b.block AND least(a.holders, b.holders) > 1"
    )
    block_pairs = prefix_index.alias("a").join(prefix_index.alias("b"), "shingle")
    candidates = block_pairs.filter(
        has_row_pair & passes_length_filter("a", "b") & passes_length_filter("b", "a")
    )
    return candidates.selectExpr("a.block AS left", "b.block AS right").distinct()


def _multiply_tiles(
    matrix: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return, per tile, each linked row's link count (including duplicates) and the smallest node connected to it."""
    schema = arrow_schema(_TILE_EDGE_SCHEMA)

    def multiply_tile(tile):
        return as_table(_compute_tile_edges(tile.sort_by("node"), threshold), schema)

    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tile_rows = tile_blocks.join(matrix.drop("row", "rarest"), "block")
    return tile_rows.groupBy("left", "right").applyInArrow(
        multiply_tile, _TILE_EDGE_SCHEMA
    )


def _compute_tile_edges(tile: pa.Table, threshold: Fraction) -> Columns:
    blocks, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "n_shingles", "copies")
    )
    packed = Texts.of(tile["entries"])
    rows = segment_ids(packed.lengths // 8)
    _, columns = np.unique(packed.data.view(np.int64), return_inverse=True)
    side_masks = [blocks == tile[side][0].as_py() for side in ("left", "right")]
    left, right = map(np.flatnonzero, side_masks)
    operands = [
        ((np.cumsum(mask) - 1)[rows[mask[rows]]], columns[mask[rows]])
        for mask in side_masks
    ]
    overlaps = sparse_product(*operands, (len(left), len(right)))

    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if left[0] == right[0] else is_match
    )
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    degrees = sum_by(src, copies[dst], len(tile))
    linked = np.flatnonzero(degrees)
    return {
        "node": tile["node"].take(linked),
        "other": tile["node"].take(roots[linked]),
        "n_links": degrees[linked],
    }


def sparse_product(
    left: SparseEntries, right: SparseEntries, shape: tuple[int, int]
) -> np.ndarray:
    """Compute ``L @ R.T`` for two binary matrices in coordinate (COO) format.

    A sparse column increments the result for each pair of its rows. Dense columns are multiplied in panels instead.
    """
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    n_columns = max(left_columns.max(initial=0), right_columns.max(initial=0)) + 1
    right_counts = np.bincount(right_columns, minlength=n_columns)
    pair_counts = np.bincount(left_columns, minlength=n_columns) * right_counts
    is_dense = pair_counts * _DENSE_SPEEDUP >= shape[0] * shape[1]

    is_sparse = ~is_dense[left_columns]
    repeats = right_counts[left_columns[is_sparse]]
    paired_rows = right_rows[np.argsort(right_columns)][
        concat_ranges(
            lengths_to_offsets(right_counts)[left_columns[is_sparse]], repeats
        )
    ]
    flat_idx = np.repeat(left_rows[is_sparse], repeats) * shape[1] + paired_rows
    product = np.bincount(flat_idx, minlength=shape[0] * shape[1]).reshape(shape)

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    panel_width = max(1, min(is_dense.sum(), _PANEL_CELLS // max(shape)))
    for start in range(0, is_dense.sum(), panel_width):
        panels = [np.zeros((height, panel_width), np.float32) for height in shape]
        for panel, (rows, columns) in zip(panels, (left, right)):
            in_panel = (dense_idx[columns] >= start) & (
                dense_idx[columns] < start + panel_width
            )
            panel[rows[in_panel], dense_idx[columns[in_panel]] - start] = 1
        product += (panels[0] @ panels[1].T).astype(np.int64)
    return product
