"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is searched in one
task. The task sorts the candidates once per dimension, scans each list from its highest-scoring end, and fully scores
every candidate it visits. The values at the current depth give an upper bound on the score of any unseen candidate, so
a query terminates as soon as that bound cannot beat its k-th result. Early termination depends on the data: it is
effective when a few dimensions dominate, but dense, unstructured vectors need nearly a full scan.

Ties go to the smaller id, so only the first k + 1 copies of a vector can appear in a result. The rest are pruned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from chatgauge.frames import top_n_per_group
from chatgauge.llm.arrays import distinct, segment_ids, concat_ranges
from chatgauge.llm.scratch import lasting
from chatgauge.llm.texts import arrow_schema, as_table

BLOCK_ROWS = 16_384
BLOCK_CELLS = 1 << 22

_QUERY_BATCH_SIZE = 128
_NO_SCORE = -(2**63) + 1
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id, a null vector or a null or non-finite component, and vectors large enough to overflow a
    score (a squared norm of at least 2^62 after scaling). Deduplicates by id, keeping the smallest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN compares as larger than any number.
    is_valid = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    valid_df = embeddings.filter(is_valid & col("vec_id").isNotNull())
    vectors = valid_df.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    block_rows: int = BLOCK_ROWS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows with the highest inner product.

    ``vectors`` must have a unique ``vec_id`` and an integer ``vector``, as produced by ``quantize``; shorter vectors
    are zero-padded. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.
    If there are fewer than ``k`` other rows, all are returned; if there are no queries, the result is empty. Other
    columns are ignored.

    A block holds about ``block_rows`` vectors, or fewer if they would exceed ``block_cells`` components, so task
    memory does not grow with the number of dimensions. Neither setting changes the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_df = lasting(vectors.select("vec_id", "vector", is_query.alias("is_query")))
    pruned_df = lasting(
        top_n_per_group(input_df.drop("is_query"), ["vector"], ["vec_id"], k + 1).drop(
            "place"
        )
    )
    n_queries, n_dims = input_df.agg(
        count_if("is_query"), F.max(F.size("vector"))
    ).first()
    block_size = max(1, min(block_rows, block_cells // (n_dims or 1)))
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(n / block_size)) for n in (n_queries, pruned_df.count())
    )
    schema = arrow_schema(_SCORE_SCHEMA)

    def assign_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def fan_out(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search(query_block, candidate_block):
        return as_table(
            _search_blocks(query_block, candidate_block.sort_by("vec_id"), k), schema
        )

    queries = input_df.filter("is_query").select(
        assign_block(n_query_blocks), fan_out(n_candidate_blocks), "vec_id", "vector"
    )
    candidates = pruned_df.select(
        fan_out(n_query_blocks), assign_block(n_candidate_blocks), "vec_id", "vector"
    )
    query_groups = queries.toDF(
        "own_block", "searched_block", "query_id", "query"
    ).groupBy("own_block", "searched_block")
    candidate_groups = candidates.toDF(
        "asking_block", "block", "vec_id", "vector"
    ).groupBy("asking_block", "block")
    scores = query_groups.cogroup(candidate_groups).applyInArrow(search, _SCORE_SCHEMA)
    top_scores = top_n_per_group(scores, ["query_id"], [desc("score"), "vec_id"], k)
    return top_scores.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search_blocks(query_block: pa.Table, candidate_block: pa.Table, k: int) -> dict:
    query_ids = query_block["query_id"].to_numpy()
    vec_ids = candidate_block["vec_id"].to_numpy()
    if not len(query_ids) or not len(vec_ids):
        return {"query_id": [], "vec_id": [], "score": []}
    queries, candidates = _to_matrices(
        query_block["query"].combine_chunks(),
        candidate_block["vector"].combine_chunks(),
    )
    positions = np.minimum(np.searchsorted(vec_ids, query_ids), len(vec_ids) - 1)
    self_rows = np.where(vec_ids[positions] == query_ids, positions, -1)
    index = SortedLists(candidates)
    batches = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    rows, scores = np.concatenate(
        [index.search(queries[batch], self_rows[batch], k) for batch in batches], axis=1
    )
    found = scores > _NO_SCORE
    return {
        "query_id": query_ids[np.nonzero(found)[0]],
        "vec_id": vec_ids[rows[found]],
        "score": scores[found],
    }


def _to_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert Arrow list columns to matrices, zero-padded to a common width."""
    column_lengths = [column.value_lengths().to_numpy() for column in columns]
    matrices = [
        np.zeros((len(lengths), max(1, *map(np.max, column_lengths))), np.int64)
        for lengths in column_lengths
    ]
    for matrix, column, lengths in zip(matrices, columns, column_lengths):
        matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
            column.flatten().to_numpy()
        )
    return matrices


class SortedLists:
    """A block of integer vectors with one sorted list per dimension. ``scored`` counts the inner products computed."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.scored = 0

    def search(
        self, queries: np.ndarray, self_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores for each query, excluding self-matches. Ties go to the first row.

        Active queries scan the lists together, doubling the depth at each step and sharing the candidates visited.
        """
        size = len(self.vectors)
        best_rows = np.full((len(queries), k), size)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        unseen = np.ones(size, bool)
        depth = 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(size, 2 * depth + 1)
            from_top = self.rows[
                size - next_depth : size - depth, (weights >= 0).any(axis=0)
            ]
            from_bottom = self.rows[depth:next_depth, (weights < 0).any(axis=0)]
            new_rows = distinct(np.concatenate([from_top.ravel(), from_bottom.ravel()]))
            new_rows = new_rows[unseen[new_rows]]
            depth = next_depth
            unseen[new_rows] = False

            scores = self._products(weights, new_rows)
            scores[self_rows[active, None] == new_rows] = _NO_SCORE
            rows, scores = _merge_top_k(
                best_rows[active], best_scores[active], new_rows, scores
            )
            best_rows[active], best_scores[active] = rows, scores

            bounds = (
                weights
                * np.where(
                    weights >= 0, self.values[size - depth], self.values[depth - 1]
                )
            ).sum(axis=1)
            loses_tie = rows[:, -1] > unseen.argmax()
            active = active[
                (bounds > scores[:, -1]) | ((bounds == scores[:, -1]) & loses_tie)
            ]
        return best_rows, best_scores

    def _products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products. float64 is much faster, and exact while partial sums stay below 2^53."""
        vectors = self.vectors[rows]
        self.scored += len(queries) * len(rows)
        if (
            int(np.abs(queries).sum(axis=1).max()) * int(np.abs(vectors).max(initial=0))
            >= 2**53
        ):
            return queries @ vectors.T
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> list[np.ndarray]:
    """Merge new candidates into each query's top k. ``new_rows`` must be sorted and is shared by all queries."""
    k, query_idx = rows.shape[1], np.arange(len(rows))
    for _ in range(min(k, len(new_rows))):
        top = new_scores.argmax(axis=1)
        rows, scores = np.column_stack([rows, new_rows[top]]), np.column_stack(
            [scores, new_scores[query_idx, top]]
        )
        new_scores[query_idx, top] = _NO_SCORE
    order = np.lexsort((rows, -scores))[:, :k]
    return [np.take_along_axis(values, order, axis=1) for values in (rows, scores)]
