"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from chatgauge.frames import create_small_df
from chatgauge.llm import queries
from chatgauge.llm.components import connected_components
from chatgauge.llm.jaccard import drop_near_duplicates, jaccard_join, sparse_product
from chatgauge.llm.scratch import scratch
from chatgauge.llm.shards import ShardingConfig
from tests.llm.plain import find_jaccard_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def generate_near_duplicates(seed, count):
    """Generate near-duplicates by random edits, with shuffled IDs. About a third of the texts share a prefix."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        if texts and rng.random() < 0.8:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = generate_text(
                    rng.random(), rng.randrange(2)
                ).split()
            texts.append(rng.choice([" ", "\n"]).join(words))
        else:
            texts.append(
                "Read all about it here and now " * (i % 3 == 0)
                + generate_text(i, rng.randrange(90))
            )
    return list(zip(rng.sample(range(count), count), texts))


@pytest.mark.parametrize(
    ("size", "threshold", "fan_in"), [(4, 0.85, 1000), (2, 0.5, 7)]
)
def test_finds_all_similar_pairs_with_small_shards_and_blocks(
    spark, size, threshold, fan_in
):
    rows = [
        *generate_near_duplicates(size, 400),
        *EDGE_CASE_ROWS,
        (None, "WORD"),
        (None, "a text without an id"),
    ]
    result_df = jaccard_join(
        make_documents_df(spark, rows, 3),
        size,
        threshold,
        ShardingConfig(6000, fan_in),
        block_rows=8,
    )
    assert Counter(collect_sorted_tuples(result_df, "*")) == Counter(
        find_jaccard_components(rows, size, threshold)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    rows = [
        (1, make_range_text(0, 17)),
        (2, make_range_text(0, 20)),
        (3, make_range_text(100, 116)),
        (4, make_range_text(100, 119)),
    ]
    rows += [
        (5, make_range_text(1000, 201_000)),
        (6, make_range_text(1000, 181_000)),
        (7, make_range_text(1000, 281_000)),
    ]
    result_df = jaccard_join(
        with_conflicting_columns(
            make_documents_df(spark, rows), ["row", "n_links", "shard"]
        ),
        1,
        0.85,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
    ]


def test_handles_large_clusters_of_exact_and_near_duplicates(spark):
    base_text = generate_text(1, 120)
    texts = [
        [generate_text(0, 50), f"{base_text} edit{i // 6}", generate_text(i, 30)][i % 3]
        for i in range(3000)
    ]
    result_df = jaccard_join(
        make_documents_df(spark, list(enumerate(texts)), 4), block_rows=128
    )
    expected = [(i, *[(0, 999), (1, 999), (i, 0)][i % 3]) for i in range(3000)]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "component_id", "n_links")
        == expected
    )


def test_handles_templated_pages_above_and_below_threshold(spark):
    def make_page(template, doc_id, n_unique_words):
        return doc_id, " ".join(
            [
                *(f"{template}{n}" for n in range(20)),
                *(f"{doc_id}:{n}" for n in range(n_unique_words)),
            ]
        )

    rows = [make_page("a", doc_id, 2) for doc_id in range(30_000)]
    rows += [
        make_page("b", -1, 3),
        make_page("b", -2, 3),
        make_page("c", -3, 0),
        make_page("c", -4, 3),
        make_page("c", -5, 3),
    ]
    expected = [(-5, -5, 1), (-4, -5, 1), (-3, -5, 2), (-2, -2, 0), (-1, -1, 0)]
    result_df = jaccard_join(
        make_documents_df(spark, rows, 4), shingle_words=1, block_rows=8
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "component_id", "n_links"
    ) == expected + [(n, 0, 29_999) for n in range(30_000)]


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (3, generate_text(1, 99)),
        (2, generate_text(1, 100)),
        (None, generate_text(1, 98)),
        (905, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, 2), ["carried", "row", "shard", "component_id"]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_tuples(deduped_df, "doc_id", "text")) == Counter(
        {*EDGE_CASE_ROWS, (2, generate_text(1, 100)), (905, "")}
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)


def test_sparse_product_matches_dense_product_for_mixed_column_densities():
    rng = np.random.default_rng(0)
    densities = rng.choice([0.003, 0.02, 0.5], 9000)
    left, right = (
        rng.random((n_rows, len(densities))) < densities for n_rows in (500, 300)
    )
    product = sparse_product(np.nonzero(left), np.nonzero(right), (500, 300))
    assert (product == left.astype(float) @ right.T.astype(float)).all()


def test_connected_components_converges_quickly_on_shuffled_path_graph(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = create_small_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node bigint, other bigint",
    )
    materialized_dfs = []
    with scratch(spark) as materialize:
        roots_df = connected_components(
            edges_df, lambda df: materialized_dfs.append(df) or materialize(df)
        )
        assert collect_sorted_tuples(roots_df, "*") == [
            (node, 0) for node in range(1, 300)
        ]
    assert len(materialized_dfs) < 30


def test_report_matches_brute_force(spark, data_dir):
    expected = find_jaccard_components(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"), 4, 0.85
    )
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir), "*"
    ) == sorted(expected)
