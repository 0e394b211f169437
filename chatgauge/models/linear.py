"""Scoring with multiple linear bag-of-tokens models in a single pass over the text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, expr, get, lit

from chatgauge.functions.common import nested_literal
from chatgauge.functions.labels import FALLBACK_LABELS
from chatgauge.functions.vectors import softmax, argmax
from chatgauge.models.token_vectors import Pooling, TokenVectors

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Head:
    """A classification head. Each class's score is ``bias + sum(token_weights) / token_count ** length_power``."""

    labels: list[str]
    bias: list[float]
    length_power: float = 0.0


def build_multi_head_pooling(
    heads: Mapping[str, Head], max_tokens: int | None = None
) -> Pooling:
    """Build a pooling config that concatenates the class scores of all heads, in order, into one vector."""
    class_params = [
        (bias, head.length_power) for head in heads.values() for bias in head.bias
    ]
    return Pooling(
        [bias for bias, _ in class_params],
        [power for _, power in class_params],
        max_tokens,
    )


class Prediction:
    """One model's prediction columns for the output of :meth:`LinearScorer.score`. All are null for a null text."""

    def __init__(self, labels: list[str], offset: int):
        self._labels = labels
        self.scores = expr(f"slice(bag.pooled, {offset + 1}, {len(labels)})")

    @cached_property
    def class_index(self) -> Column:
        """The index of the predicted class."""
        return argmax(self.scores)

    @cached_property
    def label(self) -> Column:
        """The name of the predicted class."""
        return get(nested_literal(self._labels, "array<string>"), self.class_index)

    @cached_property
    def probabilities(self) -> Column:
        """The probability of every class, in class order."""
        return softmax(self.scores)

    @cached_property
    def confidence(self) -> Column:
        """The probability of the predicted class."""
        return array_max(self.probabilities)


class LinearScorer:
    """Scores named models that share one set of token vectors, pooled with :func:`build_multi_head_pooling`."""

    def __init__(self, vectors: TokenVectors, heads: Mapping[str, Head]):
        self._vectors = vectors
        self._predictions, offset = {}, 0
        for name, head in heads.items():
            self._predictions[name] = Prediction(head.labels, offset)
            offset += len(head.labels)

    def __getitem__(self, name: str) -> Prediction:
        return self._predictions[name]

    def score(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add the ``bag`` column, from which each model's :class:`Prediction` is derived."""
        return self._vectors.with_bag(df, tokens)

    def label(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Predict each task's label column and add ``inference_error``. Model names must be task names."""
        labels = {
            task: coalesce(self[task].label, lit(FALLBACK_LABELS[task]))
            for task in self._predictions
        }
        return (
            self.score(df, tokens)
            .withColumns({**labels, "inference_error": expr("bag.error")})
            .drop("bag")
        )
