"""Test benchmark decontamination against a brute-force n-gram search."""

import random

import pytest

from chatgauge.frames import create_small_df
from chatgauge.llm import queries
from chatgauge.llm.decontamination import find_contamination
from tests.llm.plain import compute_contamination, sha256
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_adds_columns,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_ITEMS = [
    (None, "one id"),
    (70, None),
    (71, "?!"),
    (9, "WORD"),
    (10, "word"),
    (10, "word"),
    (10, "two texts"),
]
TEN_WORD_TEXT = "a b c d e f g h i j"


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_small_vocabulary_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(block_bytes)
    items = [
        *(
            (item_id, generate_text(item_id, rng.randrange(2, 25), 9))
            for item_id in range(20, 50)
        ),
        *EDGE_CASE_ITEMS,
    ]
    excerpts = [
        text.upper().replace(" ", ", ")[rng.randrange(20) :] for _, text in items[:30]
    ]
    texts = [
        f"{rng.choice(excerpts)} {generate_text(-n, n % 40, 9)} {rng.choice(excerpts)}"
        for n in range(200)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    flagged_df = find_contamination(
        make_documents_df(spark, rows, 2),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    actual = collect_sorted_tuples(flagged_df, "doc_id", "n_words", "n_hit", "item_ids")
    assert sorted(map(repr, actual)) == sorted(
        map(repr, compute_contamination(rows, items))
    )


def test_match_requires_full_ngram_within_one_document(spark):
    long_text = f"{generate_text(1, 300_000)} {TEN_WORD_TEXT} k"
    rows = [
        (1, TEN_WORD_TEXT[:-2]),
        (2, "j k"),
        (3, f"x {TEN_WORD_TEXT}. {TEN_WORD_TEXT}! x {TEN_WORD_TEXT}"),
        (4, long_text),
    ]
    results = (
        find_contamination(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, [(1, f"{TEN_WORD_TEXT} k")]),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.hits)) for row in results] == [
        [],
        [],
        [(1, 21), (22, 32)],
        [(300_000, 300_011)],
    ]
    assert [row.contaminated for row in results] == [False, False, True, True]


def test_lower_containment_threshold_tolerates_one_substitution_at_any_position(spark):
    rows = [
        *enumerate(TEN_WORD_TEXT.replace(word, "x") for word in TEN_WORD_TEXT.split()),
        (10, "a b x d e f g x i j"),
    ]
    for threshold, expected in ((5 / 8, list(range(10))), (7 / 8, [0, 9])):
        flagged_df = find_contamination(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, [(1, TEN_WORD_TEXT)]),
            min_containment=threshold,
        )
        assert [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                flagged_df.filter("contaminated"), "doc_id"
            )
        ] == expected


@pytest.mark.parametrize(
    ("items", "block_bytes"),
    [([], 100), (EDGE_CASE_ITEMS, 100), (EDGE_CASE_ITEMS[-2:], 12)],
)
def test_handles_edge_case_rows_and_column_conflicts(spark, items, block_bytes):
    assert_adds_columns(
        spark,
        lambda docs: find_contamination(
            docs, make_benchmark_df(spark, items), block_bytes=block_bytes
        ),
        ["n_words", "hits", "item_ids", "n_hit", "contaminated"],
        ["row", "digest", "item_id"],
    )


def test_contamination_report_matches_brute_force(spark, data_dir):
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    items = read_parquet_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3])), row[2] > 0)
        for row in compute_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, data_dir), "*"
    ) == sorted(expected)
