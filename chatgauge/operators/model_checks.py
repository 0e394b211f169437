"""Served model diagnostics: raw vs. cleaned text evaluation, vocabulary coverage and model swap backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, size, struct

from chatgauge.frames import broadcast_if_small, with_column_no_pushdown
from chatgauge.functions.labels import TASKS, normalize_label
from chatgauge.functions.text import split_words_and_tags
from chatgauge.functions.times import MINUTE, floor_timestamp
from chatgauge.models.labeler import Labeler
from chatgauge.models.stored import StoredModels, model_input
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.lexicon import Lexicon
from chatgauge.operators.metrics import (
    SCORE_COLUMNS,
    compute_class_counts,
    compute_overall_scores,
)
from chatgauge.operators.signals import (
    FLAG_COLUMNS,
    SIGNALS,
    flag_messages,
    with_signals,
)

TEXT_FORMS = ("raw", "cleaned")


def _label_raw_and_cleaned(
    messages: DataFrame, lexicon: Lexicon, models: StoredModels
) -> DataFrame:
    """Add ``raw_<task>`` and ``cleaned_<task>`` predictions to non-null messages. Cleaned text preserves tag case."""
    labelled = clean_text(messages.filter("message IS NOT NULL"), lexicon)
    for form, text in zip(TEXT_FORMS, (lower("message"), col("cleaned")), strict=True):
        predictions = {f"{form}_{task}": models.scorer[task].label for task in TASKS}
        labelled = models.scorer.score(labelled, model_input(text)).withColumns(
            predictions
        )
    return labelled


def _stack(rows: list[str], columns: str) -> str:
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"


def evaluate_against_ground_truth(
    corpus: DataFrame, lexicon: Lexicon, models: StoredModels
) -> DataFrame:
    """Compute accuracy and F1 per task and text form. Ground-truth labels unknown to a model still count as classes."""
    keys = ["task", "text_form"]
    true_labels = {f"hand_{task}": normalize_label(task) for task in TASKS}
    labelled = _label_raw_and_cleaned(corpus.withColumns(true_labels), lexicon, models)
    stack_rows = [
        f"'{task}', '{form}', hand_{task}, {form}_{task}"
        for task in TASKS
        for form in TEXT_FORMS
    ]
    examples = labelled.selectExpr(
        _stack(stack_rows, "task, text_form, label, predicted")
    ).filter("label IS NOT NULL")
    return compute_overall_scores(
        compute_class_counts(examples, keys), keys
    ).selectExpr(*keys, "example_count", *SCORE_COLUMNS)


def compare_raw_and_cleaned_labels(
    messages: DataFrame, lexicon: Lexicon, models: StoredModels
) -> DataFrame:
    """Count messages by task, raw-text prediction and cleaned-text prediction."""
    stack_rows = [f"'{task}', raw_{task}, cleaned_{task}" for task in TASKS]
    return (
        _label_raw_and_cleaned(messages.select("message"), lexicon, models)
        .selectExpr(_stack(stack_rows, "task, raw_label, clean_label"))
        .groupBy("task", "raw_label", "clean_label")
        .agg(expr("count(*) AS message_count"))
    )


def find_unknown_tokens(
    messages: DataFrame, lexicon: Lexicon, model_tokens: DataFrame
) -> DataFrame:
    """Return out-of-vocabulary tokens in the cleaned messages, with usage counts and first and last timestamps.

    All counts use map-side partial aggregation, and distinct counts are partitioned by author and by video as well
    as by token, so even a token that appears in a third of all messages does not cause skew.
    """
    cleaned = clean_text(
        messages.select("video_id", "author", "ts", "message"), lexicon
    )
    # Explode each message into one row per token occurrence, plus one row per distinct token for message_count.
    tokenized = with_column_no_pushdown(
        cleaned, "tokens", split_words_and_tags("cleaned")
    ).withColumn("uses", size("tokens"))
    exploded = tokenized.selectExpr(
        "*", "posexplode(tokens || array_distinct(tokens)) AS (at, token)"
    )
    return (
        exploded.join(broadcast_if_small(model_tokens.select("token")), "token", "anti")
        .groupBy("token")
        .agg(
            expr("count_if(at < uses) AS occurrences"),
            expr("count_if(at >= uses) AS message_count"),
            expr("count(DISTINCT author) AS author_count"),
            expr(
                "count(DISTINCT video_id) + max(int(video_id IS NULL)) AS video_count"
            ),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )


def backtest_model_swap(
    history: DataFrame, new_models: Labeler, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare message counts and alert minutes under stored and new labels, per video and label-driven signal.

    The history is scanned once and is not modified.
    """
    signal_flags = dict(zip(SIGNALS[1:], FLAG_COLUMNS, strict=True))
    stored = flag_messages(history.filter("ts IS NOT NULL")).withColumn(
        "stored", struct(*FLAG_COLUMNS)
    )
    relabelled = flag_messages(
        new_models.label(stored.select("video_id", "ts", "message", "stored"))
    )

    def count_per_signal(condition: str) -> Column:
        counts = (
            f"count_if({condition.format(flag)}) AS {signal.count}"
            for signal, flag in signal_flags.items()
        )
        return struct(*map(expr, counts))

    per_minute = relabelled.groupBy(
        "video_id", floor_timestamp("ts", MINUTE).alias("window_start")
    ).agg(
        expr("count(*) AS total_messages"),
        count_per_signal("stored.{0}").alias("stored"),
        count_per_signal("{0}").alias("new"),
        count_per_signal("stored.{0} != {0}").alias("changed"),
    )
    for version in ("stored", "new"):
        counts = {signal.count: col(version)[signal.count] for signal in signal_flags}
        alerts = struct(
            *(
                thresholds.exceeded(signal).alias(signal.count)
                for signal in signal_flags
            )
        )
        per_minute = with_signals(per_minute.withColumns(counts)).withColumn(
            f"{version}_alert", alerts
        )
    metrics = ["stored", "new", "changed", "stored_alert", "new_alert"]
    stack_rows = [
        ", ".join(
            [f"'{signal.name}'", *(f"{metric}.{signal.count}" for metric in metrics)]
        )
        for signal in signal_flags
    ]
    return (
        per_minute.selectExpr(
            "video_id", _stack(stack_rows, ", ".join(["signal_name", *metrics]))
        )
        .groupBy("video_id", "signal_name")
        .agg(
            expr("count(*) AS active_minutes"),
            *(expr(f"sum({metric}) AS {metric}_messages") for metric in metrics[:3]),
            expr("count_if(stored_alert AND new_alert) AS kept_alerts"),
            expr("count_if(stored_alert AND NOT new_alert) AS lost_alerts"),
            expr("count_if(new_alert AND NOT stored_alert) AS gained_alerts"),
        )
    )
