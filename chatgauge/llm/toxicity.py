"""Compression-based toxicity detection: a text window is toxic if it compresses better with a toxic dictionary.

Two zstandard dictionaries are trained, one on toxic and one on ordinary documents. Every window is compressed with
both, and a document is scored by its most toxic span of consecutive windows, so a long document cannot dilute a toxic
passage. The byte-saving thresholds for a window to count and for a span to be toxic are calibrated on the labels.

Toxic documents consist mostly of ordinary words, and on raw bytes a short insult saves less than random matches do.
Two steps remove that noise. First, each word is encoded as two 8-byte hash codes, one for its stem and one for the
whole word, so a match covers a whole stem or word and always saves bytes. Second, each dictionary is trained only on
the codes that are discriminative for its class.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    exp,
    floor,
    least,
    lit,
    log,
    log2,
    posexplode,
)

from chatgauge.llm.arrays import (
    distinct_pairs,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from chatgauge.llm.labelled import get_consistent_labels, bounded_sample, sigmoid
from chatgauge.llm.model_files import load_arrays, save_arrays
from chatgauge.llm.scratch import lasting
from chatgauge.llm.texts import (
    ALPHANUMERIC,
    Columns,
    Texts,
    Words,
    annotate,
    hash_spans,
)

WINDOW_WORDS = 16
STRETCH_WINDOWS = 16
MAX_SAVING = 16

_STEM_BYTES = 6
_CODE_BYTES = 8
_CODES_PER_WORD = 2
_COUNTER_BITS = 22
# Minimum between-class frequency ratio and log-likelihood ratio for a code to be discriminative.
_LEAST_RATIO, _LEAST_EVIDENCE = 10, 8
_SEGMENT_BYTES = 32
# zstandard stores a block raw unless compression saves a few bytes, and never matches at the very end of its input.
# Each window is therefore padded with a compressible prefix and an incompressible suffix.
_LEAD, _TRAIL = bytes(32), bytes(range(2, 14))
# Approximate bytes saved per word found in the dictionary.
_WORD_SAVING = 10
_RIDGE = 0.1
_NEWTON_STEPS = 100
_BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two trained dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """The minimum bytes saved for a window to be toxic, and the document-level logistic regression weights."""

    least_saving: int
    weights: tuple[float, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted dictionaries and calibration needed to score unseen texts."""

    dictionaries: Dictionaries
    calibration: Calibration


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", threshold: float = 0.5
) -> DataFrame:
    """Fit on the labels in ``label_col`` (1 is toxic) and score each full ``text``, compressing it only once.

    Returns ``docs`` without ``text``, plus the columns added by ``compare_windows`` and ``classify``. Null and
    conflicting labels are ignored; with no labels, every score is 0.5. A null or empty text is scored as a single
    empty window. Duplicate rows are preserved, and empty input gives an empty result.
    """
    savings_df = lasting(
        compare_windows(docs, train_dictionaries(docs, labels, label_col)).drop("text")
    )
    return classify(savings_df, calibrate(savings_df, labels, label_col), threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
) -> ToxicityModel:
    """Fit the same model as ``score_toxicity`` and return it for use on other texts."""
    dictionaries = train_dictionaries(docs, labels, label_col)
    return ToxicityModel(
        dictionaries, calibrate(compare_windows(docs, dictionaries), labels, label_col)
    )


def apply_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score like ``score_toxicity``, but use a fitted model and keep ``text``. Supports streaming DataFrames."""
    return classify(
        compare_windows(docs, model.dictionaries), model.calibration, threshold
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, model_dir: str
) -> None:
    """Save a model to ``model_dir`` so that later corpora can be scored consistently."""
    contents = {
        name: np.frombuffer(content, np.uint8)
        for name, content in asdict(model.dictionaries).items()
    }
    save_arrays(spark, model_dir, "toxicity", contents | asdict(model.calibration))


def load_toxicity_model(spark: SparkSession, model_dir: str) -> ToxicityModel:
    """Load the model that ``save_toxicity_model`` wrote to ``model_dir``."""
    arrays = load_arrays(spark, model_dir, "toxicity")
    dictionaries = Dictionaries(arrays["toxic"].tobytes(), arrays["ordinary"].tobytes())
    return ToxicityModel(
        dictionaries,
        Calibration(int(arrays["least_saving"]), tuple(arrays["weights"].tolist())),
    )


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 6000,
    max_bytes: int = 16 << 20,
    dictionary_bytes: int = 128 << 10,
) -> Dictionaries:
    """Train both dictionaries, each on a sample of whole texts capped at ``max_documents`` and ``max_bytes``.

    The ordinary dictionary also includes harmless words with a toxic stem, so that their net saving is zero.
    A class with no examples or no discriminative codes gets an empty dictionary.
    """

    def sample_and_encode(label: int) -> tuple[np.ndarray, np.ndarray]:
        class_labels = get_consistent_labels(labels, label_col).filter(
            col("label") == label
        )
        return _encode_and_count(
            bounded_sample(docs, class_labels, max_documents, max_bytes)[0]
        )

    (toxic, toxic_counts), (ordinary, ordinary_counts) = sample_and_encode(
        1
    ), sample_and_encode(0)
    toxic_mask = _is_discriminative(toxic_counts, ordinary_counts)
    ordinary_mask = _is_discriminative(ordinary_counts, toxic_counts)
    is_harmless = ordinary_mask[_counter_index(ordinary)]
    is_toxic = toxic_mask[_counter_index(ordinary)]
    is_harmless[:, 1] |= is_toxic[:, 0] & ~is_toxic[:, 1]
    training_codes = toxic[toxic_mask[_counter_index(toxic)]], ordinary[is_harmless]
    return Dictionaries(
        *(_train_dictionary(codes, dictionary_bytes) for codes in training_codes)
    )


def _encode_words(words: Words) -> np.ndarray:
    """Return one row per word, holding the hash codes of its stem and of the whole word."""
    stems = hash_spans(
        words.data, words.starts, np.minimum(words.ends - words.starts, _STEM_BYTES)
    )
    return np.column_stack([mix64(stems), words.hashes])


def _counter_index(codes: np.ndarray) -> np.ndarray:
    return (codes >> (64 - _COUNTER_BITS)).view(np.int64)


def _encode_and_count(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes of the texts and the document frequency of each code.

    Texts with the same minimum shingle hash (MinHash) are usually near-duplicates. Only the first is kept; otherwise
    rare words in a heavily duplicated text would appear discriminative for its class.
    """
    codes = [np.zeros((0, _CODES_PER_WORD), np.uint64)]
    counts = np.zeros(1 << _COUNTER_BITS, np.int32)
    seen = set()
    for chunk in texts.chunks():
        words = Words(chunk, ALPHANUMERIC)
        starts, shingle_hashes = words.shingles(4)
        is_new = np.ones(len(chunk), bool)
        for row, doc_hashes in enumerate(
            np.split(shingle_hashes, np.searchsorted(starts, words.offsets[1:-1]))
        ):
            if len(doc_hashes):
                is_new[row] = doc_hashes.min() not in seen
                seen.add(doc_hashes.min())
        word_mask = is_new[words.rows]
        codes.append(_encode_words(words)[word_mask])
        _, buckets = distinct_pairs(
            np.repeat(words.rows[word_mask], _CODES_PER_WORD),
            _counter_index(codes[-1]).ravel(),
        )
        np.add.at(counts, buckets, np.int32(1))
    return np.concatenate(codes), counts


def _is_discriminative(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the hash buckets that are significantly more frequent in this class than in the other."""
    mask = np.zeros(len(class_counts), bool)
    prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    observed = np.flatnonzero(class_counts)
    n_class = class_counts[observed]
    n_other = other_counts[observed]
    llr = n_class * np.log(n_class / (n_class + n_other) / prior)
    llr += n_other * np.log(np.maximum(n_other, 1) / (n_class + n_other) / (1 - prior))
    mask[observed] = (llr >= _LEAST_EVIDENCE) & (
        n_class * (1 - prior) >= _LEAST_RATIO * n_other * prior
    )
    return mask


def _train_dictionary(codes: np.ndarray, size: int) -> bytes:
    step = WINDOW_WORDS * _CODES_PER_WORD
    samples = [
        codes[start : start + step].tobytes() for start in range(0, len(codes), step)
    ]
    try:
        trained = zstandard.train_dictionary(
            size, samples, k=_SEGMENT_BYTES, d=_CODE_BYTES, split_point=1.0, steps=1
        )
    except zstandard.ZstdError:
        if codes.nbytes > size:
            raise
        # Training fails with too few samples. They all fit in the dictionary, so use them directly.
        return codes.tobytes()
    return trained.as_bytes()


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that uses a dictionary's content but not its entropy tables, which would add noise."""
    dictionary = zstandard.ZstdCompressionDict(
        b"\n" * 8 + content + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=5,
        hash_log=18,
        window_log=20,
        target_length=1,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def compare_windows(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Compress all windows of every ``text`` with both dictionaries, without a shuffle.

    A window's *saving* is its compressed size with the ordinary dictionary minus its size with the toxic one. Adds
    ``n_windows`` and ``savings``, where element ``i`` is the maximum total saving of any span, counting only windows
    that save more than ``i`` bytes. Existing columns with these names are overwritten.
    """
    compressors = []

    def compute_savings(texts: Texts) -> Columns:
        if not compressors:
            compressors.extend(
                map(_create_compressor, (dictionaries.ordinary, dictionaries.toxic))
            )
        words = Words(texts, ALPHANUMERIC)
        counts = np.maximum(1, -(-words.counts // WINDOW_WORDS))
        rows = segment_ids(counts)
        offsets = lengths_to_offsets(counts)
        window_bounds = np.append(
            words.offsets[rows] + WINDOW_WORDS * concat_ranges(0, counts),
            words.offsets[-1],
        )
        encoded = Texts(
            _encode_words(words).ravel().view(np.uint8),
            window_bounds * _CODES_PER_WORD * _CODE_BYTES,
        )
        windows = [_LEAD + window + _TRAIL for window in encoded.to_arrow().to_pylist()]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(map(len, map(c.compress, windows)), np.int64)
            for c in compressors
        )
        bytes_saved = np.append(0, ordinary_sizes - toxic_sizes)[:, None]
        prefix_sums = np.cumsum(
            bytes_saved * (bytes_saved > np.arange(MAX_SAVING)), axis=0
        )
        span_ends = np.minimum(
            np.arange(len(rows)) + STRETCH_WINDOWS, offsets[rows + 1]
        )
        max_savings = np.maximum.reduceat(
            prefix_sums[span_ends] - prefix_sums[:-1], offsets[:-1]
        )
        return {
            "n_windows": counts,
            "savings": pa.FixedSizeListArray.from_arrays(
                max_savings.ravel(), MAX_SAVING
            ),
        }

    return annotate(docs, compute_savings, "n_windows bigint, savings array<int>")


def _features(bytes_saved: Column) -> list[Column]:
    toxic_words = bytes_saved / _WORD_SAVING
    span_size = least("n_windows", lit(STRETCH_WINDOWS)) + 1
    return [lit(1.0), log(toxic_words + 0.5), log(span_size), toxic_words / span_size]


def calibrate(
    savings_df: DataFrame, labels: DataFrame, label_col: str = "toxic"
) -> Calibration:
    """Fit a logistic regression per saving threshold on all labelled rows, and select the one with the lowest loss.

    Ties go to the lowest threshold. Rows are first aggregated into fewer than 30,000 bins by length and bytes saved.
    """
    labelled = savings_df.select("doc_id", "n_windows", "savings").join(
        get_consistent_labels(labels, label_col), "doc_id"
    )
    exploded = labelled.select(
        "label", "n_windows", posexplode("savings").alias("place", "saved")
    )
    bins = least("n_windows", lit(STRETCH_WINDOWS)), floor(
        _BINS_PER_DOUBLING * log2(col("saved") + 1)
    )
    features = _features(col("saved"))
    means = F.array(*map(avg, features)).alias("features")
    binned = (
        exploded.groupBy("place", "label", *bins)
        .agg(count("*").alias("rows"), means)
        .toArrow()
    )
    inputs = (
        binned["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    thresholds, targets, counts = (
        binned[name].to_numpy() for name in ("place", "label", "rows")
    )
    fits = [
        _fit_logistic(*(array[thresholds == i] for array in (inputs, targets, counts)))
        for i in range(MAX_SAVING)
    ]
    best = min(range(MAX_SAVING), key=lambda i: round(fits[i][0], 6))
    return Calibration(best + 1, tuple(fits[best][1].tolist()))


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression using bounded Newton steps. Return the loss and weights."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (scores - targets)) + _RIDGE * weights
        hessian = (
            inputs.T * (counts * scores * (1 - scores))
        ) @ inputs + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    logits = inputs @ weights
    return (
        float(
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE * weights @ weights / 2
        ),
        weights,
    )


def classify(
    savings_df: DataFrame, calibration: Calibration, threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite ``bytes_saved``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``)."""
    bytes_saved = element_at("savings", calibration.least_saving).cast("bigint")
    logit = sum(
        weight * feature
        for weight, feature in zip(calibration.weights, _features(bytes_saved))
    )
    score = 1 / (1 + exp(-logit))
    predicted = (score >= threshold).cast("int")
    return savings_df.withColumns(
        {"bytes_saved": bytes_saved, "score": score, "predicted": predicted}
    )
