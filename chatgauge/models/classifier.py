"""Trained text classifiers, saved, loaded and scored in the same linear form regardless of training algorithm."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from chatgauge.functions.labels import TASKS
from chatgauge.functions.text import TAG_PATTERN, NOT_SPACE
from chatgauge.models.labeler import ModelLoadError
from chatgauge.models.linear import Head, LinearScorer, build_multi_head_pooling
from chatgauge.models.token_vectors import distribute_token_vectors
from chatgauge.operators.cleaning import clean_text
from chatgauge.operators.lexicon import load_lexicon
from chatgauge.sources.storage import Folder
from chatgauge.sources.tables import read_table

NUM_HASH_BUCKETS = 1 << 18

_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}_]++|(?=<)(?:{TAG_PATTERN})|{NOT_SPACE}"
_WEIGHTS_FILE = "weights.parquet"
_LABELS_FILE = "label_map.json"


def text_features(
    n_buckets: int = NUM_HASH_BUCKETS, cleaned: str = "cleaned"
) -> Column:
    """Hash all tags, words and other symbols in a cleaned text, returning the distinct bucket ids as decimal strings.

    Feature hashing maps every token to a bucket regardless of vocabulary size, so model size is known in advance.
    """
    tokens = regexp_extract_all(cleaned, lit(_TOKEN_PATTERN), 0)
    return array_distinct(
        transform(
            tokens, lambda token: pmod(xxhash64(token), lit(n_buckets)).cast("string")
        )
    )


@dataclass(frozen=True)
class TextClassifier:
    """A linear classifier whose ``weights`` have one row per class of the head and one column per vocabulary entry.

    ``slots`` is the number of hash buckets, and the vocabulary lists the buckets seen in training. A classifier
    trained on no rows has no classes and predicts null.
    """

    head: Head
    vocabulary: pa.Array
    weights: np.ndarray
    slots: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights and then the label map, whose presence marks a complete model."""
        weight_cols = {f"class_{index}": row for index, row in enumerate(self.weights)}
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table({"slot": self.vocabulary, **weight_cols}), buffer)
        folder = Folder(spark, path)
        folder.create(_WEIGHTS_FILE, buffer.getvalue().to_pybytes())
        metadata = asdict(self.head) | {"slots": self.slots}
        folder.create(
            _LABELS_FILE, json.dumps(metadata, ensure_ascii=False, indent=1).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a saved classifier."""
        folder = Folder(spark, path)
        if not folder.holds(_LABELS_FILE):
            raise ModelLoadError(f"there is no complete model at {path}")
        metadata = json.loads(folder.read(_LABELS_FILE))
        if "slots" not in metadata:
            raise ModelLoadError(
                f"the model at {path} does not say how its tokens were hashed; train it again"
            )
        n_buckets = metadata.pop("slots")
        head = Head(**metadata)
        vocab, *weight_cols = pq.read_table(
            pa.BufferReader(folder.read(_WEIGHTS_FILE))
        ).columns
        if len(weight_cols) != len(head.labels):
            raise ModelLoadError(f"the weights at {path} do not fit the label map")
        return cls(
            head,
            vocab.combine_chunks(),
            np.array(weight_cols).reshape(len(weight_cols), len(vocab)),
            n_buckets,
        )


def build_combined_scorer(
    spark: SparkSession, classifiers: Mapping[str, TextClassifier]
) -> LinearScorer:
    """Combine several classifiers into one scorer, so that each text is tokenised and looked up only once."""
    if len({model.slots for model in classifiers.values()}) > 1:
        raise ModelLoadError(
            "classifiers that are served together must have the same number of slots"
        )
    vocabulary = pa.concat_arrays(
        [model.vocabulary for model in classifiers.values()]
    ).unique()
    blocks = []
    for model in classifiers.values():
        block = np.zeros((len(model.weights), len(vocabulary)))
        block[:, pc.index_in(model.vocabulary, vocabulary).to_numpy()] = model.weights
        blocks.append(block)
    heads = {name: model.head for name, model in classifiers.items()}
    return LinearScorer(
        distribute_token_vectors(
            spark, vocabulary, np.vstack(blocks), build_multi_head_pooling(heads)
        ),
        heads,
    )


class TrainedModels:
    """Labels messages with three saved classifiers, one subfolder per task.

    Text is cleaned with the lexicon saved alongside the classifiers to prevent training-serving skew.
    """

    def __init__(self, spark: SparkSession, path: str):
        classifiers = {
            task: TextClassifier.load(spark, f"{path}/{task}") for task in TASKS
        }
        self._scorer = build_combined_scorer(spark, classifiers)
        self._slots = classifiers[TASKS[0]].slots
        self._lexicon = load_lexicon(read_table(spark, path, "lexicon"))

    def label(self, messages: DataFrame) -> DataFrame:
        """Predict the three label columns from the cleaned ``message``."""
        cleaned = clean_text(messages, self._lexicon, output="_cleaned")
        features = when(isnotnull("message"), text_features(self._slots, "_cleaned"))
        return self._scorer.label(cleaned, features).drop("_cleaned")
