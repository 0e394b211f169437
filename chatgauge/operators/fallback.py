"""Fallback labels for whole batches in which inference failed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from chatgauge.functions.labels import FALLBACK_LABELS


def failed_batches(labelled: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Return one row per batch with inference errors, with its failed message count and a sample error."""
    return (
        labelled.filter("inference_error IS NOT NULL")
        .groupBy(*batch_keys)
        .agg(expr("count(*) AS failed_messages"), expr("min(inference_error) AS error"))
    )


def apply_fallback_labels(
    labelled: DataFrame, failures: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Assign the fallback labels to every message in a failed batch, and add the ``inference_failed`` flag.

    Uses a join rather than a window, so a very large batch from a traffic spike stays distributed across partitions.
    """
    flagged = labelled.join(
        failures.selectExpr(*batch_keys, "true AS inference_failed"),
        list(batch_keys),
        "left",
    )
    is_failed = expr("inference_failed IS NOT NULL")
    labels = {
        task: when(is_failed, label).otherwise(col(task))
        for task, label in FALLBACK_LABELS.items()
    }
    return flagged.withColumns({**labels, "inference_failed": is_failed})
