"""Feature preparation for the training examples shared by all classifier types."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col

from chatgauge.frames import cached, collect_bounded
from chatgauge.functions.common import nested_literal
from chatgauge.models.classifier import NUM_HASH_BUCKETS, TextClassifier, text_features
from chatgauge.models.linear import MAX_CLASSES, Head


@dataclass(frozen=True)
class ModelSize:
    """Model size limits: tokens are hashed into ``slots`` buckets, and exceeding ``max_classes`` is an error."""

    slots: int = NUM_HASH_BUCKETS
    max_classes: int = MAX_CLASSES


def label_counts(df: DataFrame, max_classes: int = MAX_CLASSES) -> dict[str, int]:
    """Return the row count per ``label``, sorted by label in code point order."""
    counts = collect_bounded(
        df.groupBy("label").count(), max_classes, "distinct labels"
    )
    return dict(sorted((row["label"], row["count"]) for row in counts))


def label_index(labels: list[str]) -> Column:
    """Return the zero-based index of the ``label`` column's value in ``labels``."""
    return (
        array_position(nested_literal(labels, "array<string>"), col("label")) - 1
    ).cast("int")


@dataclass(frozen=True)
class Examples:
    """A training set. ``rows`` has ``row_id``, ``label_index`` and a sparse ``features`` vector of hash buckets."""

    rows: DataFrame
    label_counts: dict[str, int]
    vocabulary: pa.Array
    slots: int

    @property
    def labels(self) -> list[str]:
        """The labels in class order."""
        return list(self.label_counts)

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(self.label_counts.values())

    @property
    def is_trivial(self) -> bool:
        """Whether there are fewer than two classes or no features."""
        return len(self.label_counts) < 2 or len(self.vocabulary) == 0

    def classifier(self, head: Head, weights: np.ndarray) -> TextClassifier:
        """Build a classifier with the given weights over the training features."""
        return TextClassifier(head, self.vocabulary, weights, self.slots)

    def prior_classifier(self) -> TextClassifier:
        """Build a classifier that ignores the text and predicts from the class priors."""
        head = Head(self.labels, np.log(list(self.label_counts.values())).tolist())
        return self.classifier(head, np.zeros((len(self.labels), len(self.vocabulary))))


@contextmanager
def prepared_examples(
    train: DataFrame, size: ModelSize = ModelSize()
) -> Iterator[Examples]:
    """Build training examples from ``row_id``, ``cleaned`` and ``label``, cached until the context exits.

    Only hash buckets that occur in the data become features, which keeps small models compact.
    """
    with cached(
        train.select("row_id", "label", text_features(size.slots).alias("slots"))
    ) as hashed:
        counts = label_counts(hashed, size.max_classes)
        model = CountVectorizer(
            inputCol="slots", outputCol="features", binary=True, vocabSize=size.slots
        ).fit(hashed)
        features_df = model.transform(hashed).withColumn(
            "label_index", label_index(list(counts))
        )
        yield Examples(
            features_df, counts, pa.array(model.vocabulary, pa.string()), size.slots
        )
