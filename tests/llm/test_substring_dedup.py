"""Tests for suffix arrays and substring deduplication, checked against naive sorting and a sliding-window reference."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatgauge.llm import queries
from chatgauge.llm.shards import ShardingConfig
from chatgauge.llm.substring_dedup import deduplicate_substrings
from chatgauge.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tests.llm.plain import sha256, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 20, b"\xff"]), max_size=25
).map(b"".join)


@given(repetitive_bytes | st.binary(max_size=60))
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    order, ranks = suffix_array(np.frombuffer(data, np.uint8))
    suffixes = [data[start:] for start in order]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    assert ranks[order].tolist() == list(range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(np.frombuffer(data, np.uint8), order).tolist() == expected_lcp


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
@settings(deadline=None, database=None)
def test_merged_runs_are_sorted(runs):
    keys = np.array(sum(runs, []), int)
    order = merge_runs(keys, np.cumsum([0, *map(len, runs)]))
    assert sorted(order) == list(range(len(keys))) and keys[order].tolist() == sorted(
        keys
    )


def generate_texts_with_repeats(seed, count):
    """Generate texts from random words, periodic strings, one very frequent line and substrings of earlier texts."""
    rng, texts = random.Random(seed), ["é😀" * 30]
    for _ in range(count - 1):
        parts = []
        for _ in range(rng.randrange(5)):
            excerpt = rng.choice(texts)[rng.randrange(40) :][: rng.randrange(400)]
            periodic = rng.choice(["a", "ab\0", "é"]) * rng.randrange(120)
            parts.append(
                rng.choice(
                    [
                        generate_text(rng.random(), 30),
                        excerpt,
                        excerpt,
                        periodic,
                        generate_text(0, 15),
                    ]
                )
            )
        texts.append("".join(parts))
    return list(zip(rng.sample(range(count), count), texts))


def collect_dedup_results(df):
    rows = df.select("doc_id", "n_bytes", "n_removed", "removed", "kept").collect()
    return sorted(
        repr((*row[:3], list(map(tuple, row.removed)), bytes(row.kept))) for row in rows
    )


@pytest.mark.parametrize(
    ("length", "sharding", "hot_anchor"),
    [
        (100, ShardingConfig(4000), 9999),
        (100, ShardingConfig(4000, 8), 5),
        (100, ShardingConfig(), 1),
        (7, ShardingConfig(9000, 4), 50),
    ],
)
def test_result_is_independent_of_sharding_and_hot_anchor_threshold(
    spark, length, sharding, hot_anchor
):
    rows = [*generate_texts_with_repeats(length + hot_anchor, 300), *EDGE_CASE_ROWS]
    result_df = deduplicate_substrings(
        make_documents_df(spark, rows, 3),
        length,
        sharding=sharding,
        hot_anchor=hot_anchor,
    )
    assert collect_dedup_results(result_df) == sorted(
        map(repr, remove_duplicate_substrings(rows, length))
    )


def test_matches_can_overlap_but_not_span_document_boundaries(spark):
    rows = [
        (1, "aaaaa"),
        (2, "wx"),
        (3, "yz"),
        (4, "wxyz"),
        (None, "-klmn-"),
        (5, "klmn"),
        (6, "pqrs"),
        (6, "pqrs"),
    ]
    expected = [
        (None, b"--"),
        (1, b"a"),
        (2, b"wx"),
        (3, b"yz"),
        (4, b"wxyz"),
        (5, b"klmn"),
        (6, b""),
        (6, b"pqrs"),
    ]
    assert (
        collect_sorted_tuples(
            deduplicate_substrings(make_documents_df(spark, rows), 4), "doc_id", "kept"
        )
        == expected
    )


def test_whole_characters_option_preserves_partially_matched_characters(spark):
    docs_df = make_documents_df(spark, [(1, "äabcé"), (2, "Ĥabcè")])
    assert collect_sorted_tuples(deduplicate_substrings(docs_df, 4), "kept")[1] == (
        b"\xc4\xa8",
    )
    assert collect_sorted_tuples(
        deduplicate_substrings(docs_df, 4, whole_characters=True), "n_removed", "kept"
    )[1] == (3, "Ĥè".encode())


def test_texts_exceeding_shard_size_are_fully_scanned(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [(1, long_text), (2, "x" * 300_000), (3, f"<{long_text[-150:]}>")]
    result_df = deduplicate_substrings(
        make_documents_df(spark, rows), sharding=ShardingConfig(1 << 16)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (1, long_text.encode()),
        (2, b"x"),
        (3, b"<>"),
    ]


def test_passes_through_extra_columns_and_handles_empty_input(spark):
    result_df = deduplicate_substrings(
        with_conflicting_columns(
            make_documents_df(spark, [(1, None)]), ["carried", "kept", "shard"]
        )
    )
    assert result_df.columns == [
        "doc_id",
        "carried",
        "shard",
        "odd.`name",
        "n_bytes",
        "n_removed",
        "removed",
        "kept",
    ]
    assert result_df.collect() == [(1, "kept", "kept", "kept", 0, 0, [], b"")]
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    reference_rows = remove_duplicate_substrings(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"), 100
    )
    expected = [(*row[:3], len(row[3]), sha256(row[4])) for row in reference_rows]
    assert (
        collect_sorted_tuples(queries.repeated_substrings(spark, data_dir), "*")
        == expected
    )
