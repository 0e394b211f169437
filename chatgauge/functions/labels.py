"""Fallback values and normalization for the three message labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, when

from chatgauge.functions.text import trim_whitespace

# Fallback label per task, used when a message could not be scored.
FALLBACK_LABELS = {
    "emotion": "neutral",
    "toxicity": "unknown",
    "interaction_type": "other",
}
TASKS = tuple(FALLBACK_LABELS)


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label, since models and annotators differ in case and padding.

    Nearly all labels start and end with a visible ASCII character, so they skip the much slower Unicode trim.
    """
    is_unpadded = expr(
        f"{column} BETWEEN '!' AND '~' AND substring({column}, -1) BETWEEN '!' AND '~'"
    )
    return lower(when(is_unpadded, expr(column)).otherwise(trim_whitespace(column)))


def normalized_labels() -> dict[str, Column]:
    """Return normalization expressions for all three label columns, for use with ``withColumns``."""
    return {task: normalize_label(task) for task in TASKS}
