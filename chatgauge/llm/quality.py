"""A quality classifier that learns which passages matter from document-level labels.

Uses multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018). A document is a bag of
passages. Each passage is encoded as a vector ``h`` with attention logit ``w . (tanh(V h) * sigmoid(U h))``,
normalised by a softmax over its document. A logistic output layer scores the weighted sum of the vectors. A single
bad passage can therefore determine the score of a long document, without any passage-level labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chatgauge.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from chatgauge.llm.labelled import get_consistent_labels, bounded_sample, sigmoid
from chatgauge.llm.model_files import load_arrays, save_arrays
from chatgauge.llm.texts import NON_SPACE, Columns, Texts, Words, annotate

# Byte classes for the histogram features: one per group or punctuation mark. All other bytes share one class.
_BYTE_GROUPS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_CLASSES = bytes(
    next(
        (class_id for class_id, group in enumerate(_BYTE_GROUPS, 1) if byte in group), 0
    )
    for byte in range(256)
)
_WORD_LENGTHS, _WORD_BUCKETS = 16, 128
_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BATCH_DOCUMENTS = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_MIN_FEATURE_SCALE = 0.1


class Weights(NamedTuple):
    """The network parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass:
    """A forward pass over a batch of documents, given the passage features and the passage count per document."""

    def __init__(self, weights: Weights, features: np.ndarray, counts: np.ndarray):
        self.weights = weights
        self.features = features
        self.rows = segment_ids(counts)
        starts = lengths_to_offsets(counts)[:-1]
        self.encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self.content, self.gate = np.tanh(self.encoded @ weights.content), sigmoid(
            self.encoded @ weights.gate
        )
        attn_logits = (self.content * self.gate) @ weights.attention
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[self.rows]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self.rows]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, starts)
        self.scores = sigmoid(self.pooled @ weights.output + weights.output_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss."""
        weights, rows = self.weights, self.rows
        grad_logits = ((self.scores - labels) / len(labels)).astype(self.scores.dtype)
        weighted_grad = grad_logits[rows] * self.attention
        grad_attn_logits = weighted_grad * (
            (self.encoded - self.pooled[rows]) @ weights.output
        )
        grad_gated = np.outer(grad_attn_logits, weights.attention)
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            np.outer(weighted_grad, weights.output)
            + grad_content @ weights.content.T
            + grad_gate @ weights.gate.T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return Weights(
            encoder=self.features.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=self.encoded.T @ grad_content,
            gate=self.encoded.T @ grad_gate,
            attention=grad_attn_logits @ (self.content * self.gate),
            output=grad_logits @ self.pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: passage size, feature standardisation parameters and network weights."""

    passage_bytes: int
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_documents: int = 8000,
    max_bytes: int = 24 << 20,
    passage_bytes: int = 384,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier to the labels in ``column`` (1 is good), joined to ``docs`` on ``doc_id``.

    Trains for ``steps`` AdamW steps on a sample of full texts limited by ``max_documents`` and ``max_bytes``.
    Null and conflicting labels are dropped. Unless both classes are present, every text gets the same score: the
    smoothed positive rate, which is 0.5 if there are no examples at all.
    """
    texts, targets = bounded_sample(
        docs, get_consistent_labels(labels, column), max_documents, max_bytes
    )
    chunk_features = (
        _extract_features(chunk, passage_bytes)[:2]
        for chunk in list(texts.chunks()) or [texts]
    )
    features, counts = map(np.concatenate, zip(*chunk_features))
    rng = np.random.default_rng(seed)
    weights = initial_weights(
        features.shape[1], (targets.sum() + 1) / (len(targets) + 2), rng
    )
    if len(set(targets)) < 2:
        return QualityModel(passage_bytes, np.float32(0), np.float32(1), weights)

    mean = features.mean(axis=0)
    scale = features.std(axis=0) + np.float32(_MIN_FEATURE_SCALE)
    offsets = lengths_to_offsets(counts)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(targets), size=_BATCH_DOCUMENTS)
        inputs = (features[concat_ranges(offsets[batch], counts[batch])] - mean) / scale
        gradients = ForwardPass(weights, inputs, counts[batch]).gradients(
            targets[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return QualityModel(passage_bytes, mean, scale, weights)


def initial_weights(
    n_features: int, positive_rate: float, rng: np.random.Generator
) -> Weights:
    """Initialise the network weights so that every document scores ``positive_rate``."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape).astype(np.float32)

    return Weights(
        encoder=sample_normal(n_features, _ENCODING_SIZE),
        encoder_bias=np.zeros(_ENCODING_SIZE, np.float32),
        content=sample_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=sample_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        attention=sample_normal(_ATTENTION_SIZE),
        output=np.zeros(_ENCODING_SIZE, np.float32),
        output_bias=np.log([positive_rate / (1 - positive_rate)], dtype=np.float32),
    )


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save the model to ``folder`` so that later corpora can be scored consistently."""
    preprocessing = {
        "passage_bytes": model.passage_bytes,
        "centre": model.centre,
        "spread": model.spread,
    }
    save_arrays(spark, folder, "quality", preprocessing | model.weights._asdict())


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load the model that ``save_quality_model`` wrote to ``folder``."""
    arrays = load_arrays(spark, folder, "quality")
    weights = Weights(*(arrays[name] for name in Weights._fields))
    return QualityModel(
        int(arrays["passage_bytes"]), arrays["centre"], arrays["spread"], weights
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Score each ``text`` using all of its passages, without a shuffle.

    Adds ``score`` (0 to 1, higher is better), ``predicted`` (1 if ``score >= threshold``) and, to explain them, the
    byte span ``focus_start`` to ``focus_end`` of the passage with the highest attention. Ties go to the first passage.

    A null or empty text is scored as a single empty passage. All rows, including duplicates, are preserved with their
    other columns; new columns overwrite those of the same name. Empty input returns an empty result.
    """

    def score_batch(texts: Texts) -> Columns:
        features, counts, passages = _extract_features(texts, model.passage_bytes)
        # Rounding error depends on a text's position in its chunk; float64 keeps it negligible for thresholding.
        result = ForwardPass(
            model.weights,
            ((features - model.centre) / model.spread).astype(np.float64),
            counts,
        )
        top_passages = np.lexsort((-result.attention, result.rows))[
            lengths_to_offsets(counts)[:-1]
        ]
        return {
            "score": result.scores,
            "predicted": (result.scores >= threshold).astype(np.int32),
            "focus_start": passages.offsets[top_passages] - texts.offsets[:-1],
            "focus_end": passages.offsets[top_passages + 1] - texts.offsets[:-1],
        }

    return annotate(
        docs,
        score_batch,
        "score double, predicted int, focus_start bigint, focus_end bigint",
    )


def _extract_features(
    texts: Texts, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray, Texts]:
    """Return the passage feature matrix, the passage count per text, and the passages.

    Features are the square roots of these per-passage proportions: each byte class, word length and word hash bucket;
    words that repeat the previous word or any earlier word in the passage; word trigrams seen earlier in the document;
    and the passage length relative to ``passage_bytes``.
    """
    passages, counts = texts.cut(passage_bytes)
    words = Words(texts, NON_SPACE)
    word_passage_ids = segment_ids(
        np.diff(np.searchsorted(words.starts, passages.offsets))
    )

    def sqrt_histogram(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=len(passages) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(
            histogram / np.maximum(1, histogram.sum(axis=1, keepdims=True)),
            dtype=np.float32,
        )

    passage_word_keys = words.hashes ^ mix64(word_passage_ids.view(np.uint64))
    starts, trigrams = words.shingles(3)
    columns = [
        sqrt_histogram(
            segment_ids(passages.lengths),
            texts.translate(_BYTE_CLASSES),
            len(_BYTE_GROUPS) + 1,
        ),
        sqrt_histogram(
            word_passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        sqrt_histogram(
            word_passage_ids,
            (words.hashes % _WORD_BUCKETS).view(np.int64),
            _WORD_BUCKETS,
        ),
        sqrt_histogram(word_passage_ids, ~run_start_mask(passage_word_keys), 2),
        sqrt_histogram(word_passage_ids, _duplicate_mask(passage_word_keys), 2),
        sqrt_histogram(
            word_passage_ids[starts],
            _duplicate_mask(trigrams ^ mix64(words.rows[starts].view(np.uint64))),
            2,
        ),
        np.sqrt(passages.lengths / passage_bytes, dtype=np.float32),
    ]
    return np.column_stack(columns), counts, passages


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes seen earlier in the array. Relies on dictionary codes being assigned in first-occurrence order."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return ~run_start_mask(np.maximum.accumulate(codes))
