"""Classification metrics. Predictions shrink to a confusion matrix in every task, and the rest is computed from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatgauge.functions.vectors import cross_entropy, focal_loss

FOCAL_ALPHA = 0.2
FOCAL_GAMMA = 2.0

SCORE_COLUMNS = ("accuracy", "f1_macro", "f1_weighted")
CLASS_COUNT_COLUMNS = ("support", "predicted_rows", "correct_rows")

_F1 = "2 * correct_rows / (support + predicted_rows)"


def compute_class_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For rows of ``label`` and ``predicted``: how often each class was the label, the prediction, and both."""
    confusion = predictions.groupBy(*keys, "label", "predicted").agg(
        expr("count(*) AS n")
    )
    roles = confusion.selectExpr(
        *keys,
        "stack(2, label, n, 0L, if(label = predicted, n, 0L), predicted, 0L, n, 0L) "
        f"AS (label, {', '.join(CLASS_COUNT_COLUMNS)})",
    )
    return roles.groupBy(*keys, "label").agg(
        *(expr(f"sum({name}) AS {name}") for name in CLASS_COUNT_COLUMNS)
    )


def class_report(
    tallies: DataFrame, classes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Precision, recall and F1 for every row of ``classes`` (keys and ``label``). A score without cases is 0."""
    complete = classes.join(tallies, [*keys, "label"], "left").fillna(
        0, list(CLASS_COUNT_COLUMNS)
    )
    return complete.selectExpr(
        "*",
        "if(correct_rows = 0, 0D, correct_rows / predicted_rows) AS precision_score",
        "if(correct_rows = 0, 0D, correct_rows / support) AS recall_score",
        f"if(correct_rows = 0, 0D, {_F1}) AS f1_score",
    )


def compute_overall_scores(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accuracy, macro F1, weighted F1 and the accuracy of always guessing the commonest label, as percentages.

    Macro F1 averages over the classes that occur as a label or as a prediction.
    """
    return tallies.groupBy(*keys).agg(
        expr("sum(support) AS example_count"),
        expr("round(100 * sum(correct_rows) / sum(support), 2) AS accuracy"),
        expr(f"round(100 * avg({_F1}), 2) AS f1_macro"),
        expr(f"round(100 * sum(support * ({_F1})) / sum(support), 2) AS f1_weighted"),
        expr("round(100 * max(support) / sum(support), 2) AS majority_pct"),
    )


def add_example_losses(
    examples: DataFrame, alpha: float = FOCAL_ALPHA, gamma: float = FOCAL_GAMMA
) -> DataFrame:
    """Add the cross-entropy ``ce`` and the ``focal`` loss to rows of ``logits`` and ``label_index``."""
    with_entropy = examples.withColumn("ce", cross_entropy("logits", "label_index"))
    return with_entropy.withColumn("focal", focal_loss("ce", alpha, gamma))


def summarize_losses(losses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The mean and the sum of both losses per key."""
    return losses.groupBy(*keys).agg(
        expr("count(*) AS example_count"),
        expr("avg(ce) AS ce_mean"),
        expr("sum(ce) AS ce_sum"),
        expr("avg(focal) AS focal_mean"),
        expr("sum(focal) AS focal_sum"),
    )
