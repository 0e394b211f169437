"""Utilities for preparing labelled training data for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from chatgauge.frames import cached
from chatgauge.llm.texts import Texts


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null ids, other values and ids with conflicting labels."""
    parsed_labels = labels.select("doc_id", col(column).try_cast("int").alias("label"))
    by_doc = parsed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    return (
        by_doc.agg(F.min("label").alias("label"), F.max("label").alias("top"))
        .filter("label = top")
        .drop("top")
    )


def bounded_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[Texts, np.ndarray]:
    """Collect full texts and their labels in ``doc_id`` hash order, up to ``max_documents`` and ``max_bytes``.

    ``labels`` comes from ``get_consistent_labels``. If several texts share an id, the greatest in byte order is used.
    """
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", xxhash64("doc_id")
    )
    sampled_labels = broadcast(matched_labels.orderBy("draw").limit(max_documents))
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
    )
    with cached(
        grouped_texts.agg(coalesce(F.max("text"), lit("")).alias("text"))
    ) as candidates:
        eligible = candidates.filter(octet_length("text") <= max_bytes)
        sizes = (
            eligible.select("draw", octet_length("text").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        over_budget = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_bytes
        ]
        sample = (
            (
                eligible.filter(col("draw") < int(over_budget[0]))
                if len(over_budget)
                else eligible
            )
            .toArrow()
            .sort_by("draw")
        )
    return Texts.of(sample["text"]), sample["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
