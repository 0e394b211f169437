"""The served models, stored as tables: a vector per token and task, and a linear head per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lower, transform

from chatgauge.frames import collect_bounded
from chatgauge.functions.common import ColumnOrName, nested_literal
from chatgauge.functions.labels import TASKS, normalize_label
from chatgauge.functions.text import lower_or_empty, split_words
from chatgauge.functions.vectors import dot, to_double_array
from chatgauge.models.labeler import MAX_TOKENS, ModelLoadError
from chatgauge.models.linear import (
    MAX_CLASSES,
    Head,
    LinearScorer,
    build_multi_head_pooling,
)
from chatgauge.models.token_vectors import (
    MAX_BROADCAST_VALUES,
    Pooling,
    load_token_vectors,
)

VECTOR_COLUMNS = {
    "emotion": "emotion_vector",
    "toxicity": "toxicity_vector",
    "interaction_type": "interaction_vector",
}


def model_input(text: ColumnOrName) -> Column:
    """Tokenize the text into words and truncate to the served models' maximum sequence length."""
    return F.slice(split_words(text), 1, MAX_TOKENS)


def _load_classes_by_task(
    heads: DataFrame, tasks: Sequence[str], max_classes: int
) -> dict[str, list[dict]]:
    normalized = heads.withColumn("class_name", normalize_label("class_name"))
    rows = sorted(
        collect_bounded(normalized, max_classes, "model classes"),
        key=lambda row: row["class_index"],
    )
    classes_by_task = {
        task: [row for row in rows if row["task"] == task] for task in tasks
    }
    for task, classes in classes_by_task.items():
        if not classes or [row["class_index"] for row in classes] != list(
            range(len(classes))
        ):
            raise ModelLoadError(
                f"the {task} model needs classes numbered from 0 without gaps or repeats"
            )
    return classes_by_task


def _token_scores(task: str, classes: list[dict]) -> Column:
    weights = nested_literal(
        [row["weights"] for row in classes], "array<array<double>>"
    )
    return transform(
        weights, lambda class_weights: dot(class_weights, VECTOR_COLUMNS[task])
    )


class StoredModels:
    """Labels raw messages using mean-pooled token vectors and a linear head.

    Both steps are linear, so per-token class scores are precomputed at load time. Scoring a message then takes
    a single sum over its tokens for all tasks.
    """

    def __init__(
        self,
        tokens: DataFrame,
        heads: DataFrame,
        tasks: Sequence[str] = TASKS,
        truncate: bool = True,
        max_broadcast_values: int = MAX_BROADCAST_VALUES,
        max_classes: int = MAX_CLASSES,
    ):
        """Load the models. If ``truncate`` is false, messages longer than ``MAX_TOKENS`` get an inference error."""
        classes_by_task = _load_classes_by_task(heads, tasks, max_classes)
        token_scores = concat(
            *(_token_scores(task, classes) for task, classes in classes_by_task.items())
        )
        task_heads = {
            task: Head(
                [row["class_name"] for row in classes],
                [row["bias"] for row in classes],
                length_power=1.0,
            )
            for task, classes in classes_by_task.items()
        }
        entries = tokens.select("token", token_scores.alias("vector"))
        vectors = load_token_vectors(
            entries,
            build_multi_head_pooling(task_heads, MAX_TOKENS),
            max_broadcast_values,
        )
        self.scorer = LinearScorer(vectors, task_heads)
        self._tokens = (model_input if truncate else split_words)(lower("message"))

    def label(self, messages: DataFrame) -> DataFrame:
        """Predict each task's label column from the raw ``message``."""
        return self.scorer.label(messages, self._tokens)


def add_sentence_vectors(
    messages: DataFrame, tokens: DataFrame, task: str
) -> DataFrame:
    """Add ``sentence_vector``, the task's embedding of the raw ``message``. Null or blank messages get zeros."""
    entries = tokens.select(
        "token", to_double_array(VECTOR_COLUMNS[task]).alias("vector")
    )
    first_entry = entries.first()
    if first_entry is None:
        raise ModelLoadError(f"the {task} encoder has no tokens")
    vector_dim = len(first_entry["vector"])
    vectors = load_token_vectors(
        entries, Pooling(bias=[0.0] * vector_dim, length_power=[1.0] * vector_dim)
    )
    pooled = vectors.with_bag(messages, model_input(lower_or_empty("message")))
    return pooled.selectExpr("* EXCEPT (bag)", "bag.pooled AS sentence_vector")
