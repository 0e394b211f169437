"""Test pooling, scoring, fallback labels and metrics. The hand-written messages are synthetic."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from chatgauge.frames import create_small_df
from chatgauge.functions import vectors
from chatgauge.functions.labels import TASKS
from chatgauge.jobs.labelling import label_with_batch_fallback
from chatgauge.models.labeler import ModelLoadError, isolate_failures
from chatgauge.models.stored import StoredModels
from chatgauge.operators import metrics
from chatgauge.operators.outputs import (
    apply_heads,
    get_labelled_examples,
    decode_logits,
)
from chatgauge.sources.tables import read_table
from tests.keyword_models import model_tables
from tests.support import (
    assert_same_rows,
    time_at,
    make_wire_record,
    collect_dicts,
    table,
    collect_sorted_tuples,
)

FALLBACK_PREDICTION = ("neutral", "unknown", "other")
NO_KEYWORD_PREDICTION = ("neutral", "non_toxic", "other")


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_pooling(spark):
    token_vectors = expr("array(array(1F, -2F), array(3F, -4F), array(8F, -9F))")
    assert evaluate_expression(
        spark, vectors.masked_mean_pool(token_vectors, lit([1, 1, 0]))
    ) == [2, -3]
    assert evaluate_expression(
        spark, vectors.masked_mean_pool(token_vectors, lit([0, 0, 0]))
    ) == [0, 0]
    assert evaluate_expression(spark, vectors.mean_pool(token_vectors)) == [4, -5]
    assert evaluate_expression(spark, vectors.max_pool(token_vectors)) == [8, -2]


def test_softmax_and_losses_are_numerically_stable_for_large_logits(spark):
    assert evaluate_expression(
        spark, vectors.softmax(lit([5000.0, 4305.0, 5000.0, -5000.0]))
    ) == [0.5, 0, 0.5, 0]
    assert (
        evaluate_expression(
            spark, vectors.cross_entropy(lit([5000.0, -5000.0]), lit(1))
        )
        == 10_000
    )
    uniform_loss = vectors.cross_entropy(lit([0.0, 0.0]), lit(0))
    assert evaluate_expression(
        spark, vectors.focal_loss(uniform_loss, 0.2, 2)
    ) == pytest.approx(0.2 * 0.25 * math.log(2))


def test_ties_predict_lowest_class_index_and_unknown_tasks_predict_null(spark):
    head_rows = [
        ("t", 1, "B\r", [1.0], 0.5),
        ("t", 2, "C", [1.0], 0.5),
        ("t", 0, "A", [9.0], 0.0),
    ]
    heads_df = table(spark, "model_heads", head_rows)
    rows = [("t", [0.0], [1.0, 3.0, 3.0]), ("unknown", [0.0], [1.0])]
    outputs_df = create_small_df(
        spark, rows, "task string, sentence_vector array<double>, logits array<float>"
    )
    assert collect_sorted_tuples(
        apply_heads(outputs_df, heads_df), "class_index", "predicted"
    ) == [(None, None), (1, "B")]
    assert collect_sorted_tuples(
        decode_logits(outputs_df, heads_df), "class_index", "predicted"
    ) == [(0, None), (1, "B")]


def test_metrics_match_hand_computed_values(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (None, 0), (-100, 0), (4, 0)]
    rows = [
        (label, [float(index == predicted) for index in range(4)])
        for label, predicted in pairs
    ]
    outputs_df = create_small_df(spark, rows, "label_index int, logits array<float>")
    class_counts_df = metrics.compute_class_counts(
        get_labelled_examples(outputs_df), []
    )
    assert collect_sorted_tuples(
        metrics.compute_overall_scores(class_counts_df, []), "*"
    ) == [(5, 60, 43.33, 58, 60)]
    report_df = metrics.class_report(class_counts_df, spark.range(4).toDF("label"), [])
    assert collect_sorted_tuples(
        report_df, "label", "precision_score", "recall_score", "f1_score"
    ) == [
        (0, 1, 2 / 3, 0.8),
        (1, 1 / 3, 1, 0.5),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


@pytest.mark.parametrize("max_broadcast_values", [1_000, 1])
def test_labels_edge_case_messages(spark, max_broadcast_values):
    cases = {
        None: FALLBACK_PREDICTION,
        " \xa0": NO_KEYWORD_PREDICTION,
        "NOOB\u3000hype lag": ("excitement", "aggressive_toxic", "technical_issue"),
        "noob! <LAUGH>": NO_KEYWORD_PREDICTION,
        "trash noob": ("neutral", "aggressive_toxic", "other"),
        "trash noob trash": ("neutral", "severe_toxic", "other"),
        "x " * 511 + "wow noob": ("neutral", "non_toxic", "reaction"),
    }
    models = StoredModels(
        *model_tables(spark), max_broadcast_values=max_broadcast_values
    )
    labelled_df = models.label(
        create_small_df(spark, list(enumerate(cases)), "row_id int, message string")
    )
    assert [
        row[1:] for row in collect_sorted_tuples(labelled_df, "row_id", *TASKS)
    ] == list(cases.values())


def test_joined_and_broadcast_vocabularies_give_same_labels_and_errors(spark, data_dir):
    tokens_df, heads_df = (
        read_table(spark, data_dir, name) for name in ("model_tokens", "model_heads")
    )
    chat_df = read_table(spark, data_dir, "labeled_chat")
    messages_df = chat_df.union(
        table(spark, "labeled_chat", [(-1, "x " * 513, None, None, None)])
    )
    joined_df = StoredModels(
        tokens_df, heads_df, truncate=False, max_broadcast_values=100
    ).label(messages_df)
    assert_same_rows(
        joined_df, StoredModels(tokens_df, heads_df, truncate=False).label(messages_df)
    )
    assert not joined_df.filter("inference_error IS NOT NULL").isEmpty()


@pytest.mark.parametrize("max_broadcast_values", [1_000, 1])
def test_invalid_model_heads_fail_at_load_time(spark, max_broadcast_values):
    tokens_df, heads_df = model_tables(spark)
    wrong_dim_df = heads_df.withColumn("weights", F.slice("weights", 1, 2))
    for invalid_df in (
        heads_df.filter("task != 'emotion'"),
        heads_df.filter("class_index != 1"),
        heads_df.union(heads_df),
        wrong_dim_df,
    ):
        with pytest.raises(ModelLoadError):
            StoredModels(
                tokens_df, invalid_df, max_broadcast_values=max_broadcast_values
            )


def test_errors_are_isolated_to_failing_rows():
    outcomes = list(
        isolate_failures(lambda rows: [6 // row for row in rows], [1, 2, 0, 3, 6])
    )
    assert [value for outcome in outcomes for value in outcome.result or [None]] == [
        6,
        3,
        None,
        2,
        1,
    ]
    assert [outcome.error.split(":")[0] for outcome in outcomes if outcome.error] == [
        "ZeroDivisionError"
    ]


def test_fallback_labels_apply_only_to_failed_batch(spark, tmp_path, caplog):
    messages = [
        ("a", 0, "x " * 513),
        ("a", 1.999999, "noob"),
        ("a", 2, "x " * 512),
        ("a", 3, None),
        ("b", 0, "x"),
    ]
    rows = [
        make_wire_record(offset, text, time_at(seconds=second), topic)
        for offset, (topic, second, text) in enumerate(messages)
    ]
    strict_models = StoredModels(*model_tables(spark), truncate=False)
    labelled_df = label_with_batch_fallback(
        table(spark, "chat_wire", rows).repartition(4), strict_models, str(tmp_path)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            labelled_df, "record_offset", *TASKS, "inference_failed"
        )
    ] == [
        (*FALLBACK_PREDICTION, True),
        (*FALLBACK_PREDICTION, True),
        (*NO_KEYWORD_PREDICTION, False),
        (*FALLBACK_PREDICTION, False),
        (*NO_KEYWORD_PREDICTION, False),
    ]
    assert collect_dicts(spark.read.parquet(str(tmp_path / "failed_batches"))) == [
        {
            "topic": "a",
            "batch_start": time_at(),
            "failed_messages": 1,
            "error": "ValueError: more than 512 tokens",
        }
    ]
    assert "inference failed in 1 batches" in caplog.text
