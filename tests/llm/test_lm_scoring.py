"""Tests for language model scores, checked against an exact-arithmetic sequential context tree and a unigram model."""

import math
import zlib

import pytest
from pyspark.sql.functions import col, expr, lit

from chatgauge.frames import create_small_df
from chatgauge.llm import queries
from chatgauge.llm.context_tree import log_gamma
from chatgauge.llm.lm_scoring import score_texts
from chatgauge.llm.shards import ShardingConfig
from chatgauge.llm.tables import read_corpus_table
from tests.llm.plain import SequentialContextTree, compute_unigram_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

BASE_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"


@pytest.mark.parametrize(("depth", "fan_in"), [(0, 1000), (3, 3)])
def test_scores_match_sequential_reference(spark, depth, fan_in):
    rows = [*((i, generate_text(i, 6, 30).title()) for i in range(12)), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, 2), ["learned", "score", "key", "shard"]
    )
    scored_df = score_texts(
        docs_df, col("doc_id") % 2 == 0, depth, ShardingConfig(150, fan_in)
    )

    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 2 == 0

    tree = SequentialContextTree(
        depth, [text for doc_id, text in rows if is_training_doc(doc_id)]
    )
    tree_scores = [
        (doc_id, is_training_doc(doc_id), tree.log10_probability(text))
        for doc_id, text in rows
    ]
    tree_scores_df = create_small_df(
        spark, tree_scores, "doc_id bigint, learned boolean, score double"
    )
    for expected_df in (
        tree_scores_df,
        create_small_df(
            spark, compute_unigram_scores(rows, is_training_doc), BASE_SCORE_SCHEMA
        ),
    ):
        assert_same_rows(scored_df.select(expected_df.columns), expected_df)


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    text = generate_text(1, 200_000)
    (row,) = score_texts(
        make_documents_df(spark, [(1, text)]),
        lit(False),
        depth=1,
        sharding=ShardingConfig(1000),
    ).collect()
    assert (
        row.n_bytes,
        row.n_tokens,
        row.n_known,
        row.train_tokens,
        row.base_score,
    ) == (len(text), 200_001, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(make_documents_df(spark, []), lit(True), depth=1).collect() == []


def test_log_gamma_is_accurate_for_small_and_large_values(spark):
    values = [0.5, 1.0, 1.5, 7.0, 1000.5, 1e14]
    results = (
        create_small_df(spark, [(value,) for value in values], "x double")
        .select(log_gamma(col("x")))
        .collect()
    )
    assert [row[0] for row in results] == pytest.approx(
        list(map(math.lgamma, values)), rel=1e-13, abs=1e-11
    )


def test_report_matches_unigram_baseline_and_scores_low_quality_docs_lower(
    spark, data_dir
):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    report_df = queries.language_model_scores(spark, data_dir)
    baseline_df = create_small_df(
        spark,
        compute_unigram_scores(
            read_parquet_rows(data_dir, "documents", "doc_id", "text"), is_training_doc
        ),
        BASE_SCORE_SCHEMA,
    )
    assert_same_rows(report_df.select(baseline_df.columns), baseline_df)
    assert all(
        held_out != is_training_doc(doc_id)
        for doc_id, held_out in collect_sorted_tuples(report_df, "doc_id", "held_out")
    )
    labelled_df = report_df.filter("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    (_, low_quality_score), (_, high_quality_score) = collect_sorted_tuples(
        labelled_df.groupBy("quality").agg(expr("avg(score / n_tokens)")), "*"
    )
    assert low_quality_score < high_quality_score < 0
