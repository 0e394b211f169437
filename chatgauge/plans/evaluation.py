"""Evaluation reports for candidate and served models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatgauge.operators import metrics
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.model_checks import (
    compare_raw_and_cleaned_labels,
    evaluate_against_ground_truth,
    backtest_model_swap,
    find_unknown_tokens,
)
from chatgauge.operators.outputs import get_labelled_examples, add_class_names
from chatgauge.plans import inputs
from chatgauge.sources.storage import materialize
from chatgauge.sources.tables import read_repartitioned, read_table

_MODEL_KEYS = ["task", "model_name"]
_EXPLODE_CLASSES_EXPR = "explode(sequence(0, width - 1)) AS label"


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_examples(read_table(spark, data_dir, "model_outputs"))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 for each evaluated model."""
    scores = metrics.compute_overall_scores(
        metrics.compute_class_counts(_read_examples(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
    )
    return scores.selectExpr(*_MODEL_KEYS, "example_count", *metrics.SCORE_COLUMNS)


def eval_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, including unused classes."""
    examples = _read_examples(spark, data_dir).selectExpr("*", "size(logits) AS width")
    class_counts = materialize(
        metrics.compute_class_counts(examples, [*_MODEL_KEYS, "width"]), "class-tallies"
    )
    classes = (
        class_counts.selectExpr(*_MODEL_KEYS, "width")
        .distinct()
        .selectExpr(*_MODEL_KEYS, _EXPLODE_CLASSES_EXPR)
    )
    report = metrics.class_report(class_counts.drop("width"), classes, _MODEL_KEYS)
    report_with_names = add_class_names(
        report, read_table(spark, data_dir, "model_heads"), "label", "class_name"
    )
    return report_with_names.selectExpr(
        *_MODEL_KEYS,
        "label AS class_index",
        "class_name",
        "* EXCEPT (task, model_name, label, class_name)",
    )


def eval_example_losses(
    spark: SparkSession,
    data_dir: str,
    alpha: float = metrics.FOCAL_ALPHA,
    gamma: float = metrics.FOCAL_GAMMA,
) -> DataFrame:
    """Compute cross-entropy and focal loss per labelled example. High losses indicate hard or mislabelled rows."""
    losses = metrics.add_example_losses(_read_examples(spark, data_dir), alpha, gamma)
    return losses.selectExpr("output_id", *_MODEL_KEYS, "ce", "focal")


def eval_loss(
    spark: SparkSession,
    data_dir: str,
    alpha: float = metrics.FOCAL_ALPHA,
    gamma: float = metrics.FOCAL_GAMMA,
) -> DataFrame:
    """Compute the mean and sum of cross-entropy and focal loss for each evaluated model."""
    return metrics.summarize_losses(
        eval_example_losses(spark, data_dir, alpha, gamma), _MODEL_KEYS
    )


def served_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three served models against ground truth labels on both raw and cleaned text."""
    corpus = read_repartitioned(spark, data_dir, "labeled_chat")
    return evaluate_against_ground_truth(
        corpus,
        inputs.read_lexicon(spark, data_dir),
        inputs.load_served_models(spark, data_dir),
    )


def raw_vs_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how chat history labels would change if the live job cleaned text before scoring."""
    history = read_repartitioned(spark, data_dir, "chat_history")
    return compare_raw_and_cleaned_labels(
        history,
        inputs.read_lexicon(spark, data_dir),
        inputs.load_served_models(spark, data_dir),
    )


def lexicon_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage of the served models' out-of-vocabulary tokens in cleaned chat, for lexicon maintenance."""
    history = read_repartitioned(spark, data_dir, "chat_history")
    tokens = read_table(spark, data_dir, "model_tokens")
    return find_unknown_tokens(history, inputs.read_lexicon(spark, data_dir), tokens)


def model_swap_backtest(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count the alert minutes each video would keep, lose or gain if the served models relabelled the chat history."""
    history = read_repartitioned(spark, data_dir, "chat_history")
    return backtest_model_swap(
        history, inputs.load_served_models(spark, data_dir), thresholds
    )
