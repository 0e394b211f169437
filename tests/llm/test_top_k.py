"""Tests for top-k search with the threshold algorithm, checked against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from chatgauge.frames import create_small_df
from chatgauge.llm import queries
from chatgauge.llm.top_k import SortedLists, quantize, top_k
from tests.llm.plain import find_nearest_neighbors
from tests.llm.support import read_parquet_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples


def search(spark, rows, **options):
    embeddings_df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    quantized_df = quantize(with_conflicting_columns(embeddings_df, ["vector"]))
    input_df = with_conflicting_columns(
        quantized_df, ["score", "rank", "is_query", "block"]
    )
    return collect_sorted_tuples(
        top_k(input_df, col("vec_id") % 2 == 0, **options), "*"
    )


@pytest.mark.parametrize("block_rows", [25, 1000])
def test_handles_ties_duplicates_negative_values_and_mixed_dimensions(
    spark, block_rows
):
    rng = random.Random(block_rows)
    vectors = [
        rng.choices([-1, -0.001, 0, 0.5, 2], k=rng.choice([0, 2, 3, 3]))
        for _ in range(140)
    ]
    vectors += [[1.0, 1.0, 1.0]] * 70 + [
        None,
        [1.0, None],
        [math.nan, 9.0],
        [9.0, -math.inf],
    ]
    rows = list(zip(rng.sample(range(-100, 200), len(vectors)), vectors))
    assert search(spark, rows, block_rows=block_rows) == sorted(
        find_nearest_neighbors(rows, lambda vec_id: vec_id % 2 == 0, 5)
    )


def test_breaks_ties_by_lowest_id_in_large_duplicate_group(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "id AS vec_id", "array(3L, 4L) AS vector"
    )
    neighbors_df = top_k(
        duplicates_df, col("vec_id").isin(1, 199_999), k=2, block_rows=4
    )
    assert collect_sorted_tuples(neighbors_df, "*") == [
        (1, 1, 0, 25),
        (1, 2, 2, 25),
        (199_999, 1, 0, 25),
        (199_999, 2, 1, 25),
    ]


def test_searches_high_dimensional_vectors_in_smaller_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(40, 500)).tolist()))
    assert search(spark, rows, block_cells=4000) == sorted(
        find_nearest_neighbors(rows, lambda vec_id: vec_id % 2 == 0, 5)
    )


def test_handles_small_inputs_large_scores_and_null_or_duplicate_ids(spark):
    rows = [
        (0, [2.0**22 + 1 / 256, 1 / 256]),
        (1, [2.0**22 + 1 / 256, 0.0]),
        (3, [2.0**22 + 1 / 256, 1 / 256]),
    ]
    excluded_rows = [(None, [1.0]), (5, [1e30]), rows[0], (1, [2.0**22 + 1])]
    assert search(spark, rows + excluded_rows) == find_nearest_neighbors(
        rows, lambda vec_id: vec_id == 0, 5
    )
    assert search(spark, rows[:1]) == search(spark, rows[1:]) == search(spark, []) == []


@pytest.mark.parametrize("spread", [3, 1000])
def test_low_dimensional_search_terminates_early_with_exact_results(spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (20_000, 3))
    for query_id in range(30):
        index = SortedLists(vectors)
        neighbor_ids, _ = index.search(vectors[[query_id]], np.array([query_id]), 5)
        ranking = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert neighbor_ids[0].tolist() == ranking[ranking != query_id][:5].tolist()
        assert spread == 3 or index.scored < len(vectors) * 0.6


def test_report_matches_brute_force(spark, data_dir):
    expected = find_nearest_neighbors(
        read_parquet_rows(data_dir, "embeddings", "vec_id", "embedding"),
        lambda vec_id: vec_id % 50 == 0,
        5,
    )
    assert collect_sorted_tuples(
        queries.nearest_embeddings(spark, data_dir), "*"
    ) == sorted(expected)
