"""Decode raw model outputs into class names.

``heads`` has one row per ``task`` and ``class_index``, with its ``class_name``, ``weights`` and ``bias``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, sort_array, struct, transform

from chatgauge.frames import broadcast_if_small
from chatgauge.functions.text import trim_whitespace
from chatgauge.functions.vectors import dot, softmax, argmax

_MAX_BROADCAST_HEADS = 100


def add_class_names(
    df: DataFrame, heads: DataFrame, index_column: str, output_column: str
) -> DataFrame:
    """Add the trimmed class name, looked up by ``task`` and ``index_column``. Unmatched rows get null."""
    class_names = heads.select(
        "task",
        col("class_index").alias(index_column),
        trim_whitespace("class_name").alias(output_column),
    )
    return df.join(
        broadcast_if_small(class_names), ["task", index_column], "left"
    ).selectExpr(*df.columns, output_column)


def decode_logits(outputs: DataFrame, heads: DataFrame) -> DataFrame:
    """Add ``probabilities`` and the top class's ``class_index``, ``confidence`` and name (``predicted``)."""
    scored = outputs.withColumns(
        {"probabilities": softmax("logits"), "class_index": argmax("logits")}
    )
    with_confidence = scored.withColumn(
        "confidence", get("probabilities", "class_index")
    )
    return add_class_names(with_confidence, heads, "class_index", "predicted")


def apply_heads(df: DataFrame, heads: DataFrame) -> DataFrame:
    """Score each row's ``sentence_vector`` with its task's linear head; add ``class_index`` and ``predicted``."""
    class_struct = struct(
        "class_index",
        trim_whitespace("class_name").alias("predicted"),
        "weights",
        "bias",
    )
    heads_by_task = heads.groupBy("task").agg(
        sort_array(collect_list(class_struct)).alias("_classes")
    )
    scores = transform(
        "_classes", lambda head: head["bias"] + dot(head["weights"], "sentence_vector")
    )
    return (
        df.join(broadcast_if_small(heads_by_task, _MAX_BROADCAST_HEADS), "task", "left")
        .withColumn("_scores", scores)
        .withColumn("_best", get("_classes", argmax("_scores")))
        .selectExpr(*df.columns, "_best.class_index", "_best.predicted")
    )


def get_labelled_examples(outputs: DataFrame) -> DataFrame:
    """Keep rows whose ``label_index`` is valid for ``logits``; add ``label`` and ``predicted`` as class indices."""
    examples = outputs.filter("label_index >= 0 AND label_index < size(logits)")
    return examples.withColumns(
        {"label": col("label_index"), "predicted": argmax("logits")}
    )
