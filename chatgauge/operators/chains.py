"""Reconstruct the polling order of chat pages from their next-page tokens.

Each page points to its predecessor, so the order is each page's distance from the root of its chain. This is list
ranking, solved by pointer jumping: each page's ancestor is repeatedly replaced by its ancestor's ancestor, which
resolves a chain of length n in log2(n) iterations. Each iteration first jumps within blocks of bounded size, so the
distributed join only handles links between blocks. Most archives need one or two iterations, and no task has to
hold a whole capture.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatgauge.frames import join_null_safe, union_all
from chatgauge.operators.archive import parse_valid_pages
from chatgauge.sources.storage import materialize

# About 35 MB of links in a Python worker.
BLOCK_ROWS = 1_000_000


def _build_page_links(pages: DataFrame) -> DataFrame:
    """Link each valid page to its predecessor as ``ancestor``. A root is its own ancestor and is marked ``rooted``."""
    tokens = materialize(
        parse_valid_pages(pages, "nextPageToken string")
        .selectExpr(
            "page_id", "capture_id", "page_token", "page.nextPageToken AS next_token"
        )
        .distinct(),
        "page-tokens",
    )
    predecessors = (
        tokens.filter("next_token != ''")
        .groupBy("capture_id", expr("next_token AS page_token"))
        .agg(expr("min(page_id) AS predecessor"))
    )
    # Null-safe join keys force a separate shuffle, so AQE can split a skewed partition if many pages share a token.
    return join_null_safe(
        tokens, predecessors, ["capture_id", "page_token"], "left"
    ).selectExpr(
        "page_id",
        "capture_id",
        "coalesce(predecessor, page_id) AS ancestor",
        "if(predecessor IS NULL, 0L, 1L) AS depth",
        "predecessor IS NULL AS rooted",
        "page_token IS NULL AS from_start",
    )


def _resolve_links_within_blocks(links: DataFrame, block_rows: int) -> DataFrame:
    """Apply pointer jumping locally within each block of consecutive pages."""

    def resolve_block(block: pa.Table) -> pa.RecordBatch:
        columns = {name: block[name].to_numpy().copy() for name in block.schema.names}
        # Index of each page's ancestor in the block, or -1 if the page is rooted or its ancestor is outside the block.
        pointers = np.where(
            columns["rooted"],
            -1,
            pc.index_in(block["ancestor"], block["page_id"]).fill_null(-1),
        )
        for _ in range(block.num_rows.bit_length() + 1):
            active = np.flatnonzero(pointers >= 0)
            columns["depth"][active] += columns["depth"][pointers[active]]
            for values in (
                columns["ancestor"],
                columns["rooted"],
                columns["from_start"],
                pointers,
            ):
                values[active] = values[pointers[active]]
        return pa.RecordBatch.from_pydict(columns, block.schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            next_batches = islice(
                batches, max(block_rows // max(first_batch.num_rows, 1) - 1, 0)
            )
            yield resolve_block(pa.Table.from_batches([first_batch, *next_batches]))

    sorted_links = links.repartitionByRange(
        "capture_id", "page_id"
    ).sortWithinPartitions("capture_id", "page_id")
    return sorted_links.mapInArrow(resolve_partition, links.schema.toNullable())


def _resolve_links_across_blocks(
    unresolved_links: DataFrame, all_links: DataFrame
) -> DataFrame:
    """Apply one pointer jump with a join. Depths on a cycle may overflow, but they are discarded anyway."""
    ancestors = all_links.selectExpr(
        "page_id AS ancestor", "struct(ancestor, depth, rooted, from_start) AS onward"
    )
    return unresolved_links.join(ancestors, "ancestor").selectExpr(
        "page_id",
        "capture_id",
        "onward.ancestor",
        "coalesce(try_add(depth, onward.depth), 0) AS depth",
        "onward.rooted",
        "onward.from_start",
    )


def _store(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one iteration's links and count those that have not reached a root."""
    materialized = materialize(links, "page-links")
    return materialized, materialized.filter("NOT rooted").count()


def resolve_page_chains(pages: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each valid page's chain root, its ``depth``, and whether the chain starts at an initial poll.

    A chain that starts elsewhere indicates a gap in the archive. Pages in or downstream of a cycle get a null
    ``first_page_id``.
    """
    links, unresolved_count = _store(
        _resolve_links_within_blocks(_build_page_links(pages), block_rows)
    )
    resolved: list[DataFrame] = []
    previous_count = None
    # Each iteration resolves at least one page of every chain with a root, so no progress means only cycles remain.
    while unresolved_count not in (0, previous_count):
        compressed = _resolve_links_within_blocks(
            links.filter("NOT rooted"), block_rows
        )
        next_links = _resolve_links_across_blocks(
            compressed, union_all([links, *resolved])
        )
        resolved.append(links.filter("rooted"))
        previous_count = unresolved_count
        links, unresolved_count = _store(next_links)
    return union_all([links, *resolved]).selectExpr(
        "page_id",
        "capture_id",
        "if(rooted, ancestor, NULL) AS first_page_id",
        "if(rooted, depth, NULL) AS depth",
        "from_start",
    )
