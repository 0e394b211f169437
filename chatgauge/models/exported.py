"""Inference with transformer models exported to ONNX. Requires ``onnxruntime`` and ``tokenizers`` on every node.

Model folder layout::

    interaction_model_onnx/model.onnx, tokenizer.json    text to logits
    <task>_encoder_onnx/model.onnx, tokenizer.json       text to token vectors, for emotion and toxicity
    <task>_classifier.onnx                               sentence vector to label and probabilities
    <task>_labels.txt                                    one label per line, in class order
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from chatgauge.functions.labels import FALLBACK_LABELS, TASKS, normalize_label
from chatgauge.models.labeler import MAX_TOKENS, ModelLoadError, isolate_failures
from chatgauge.models.subwords import load_tokenizer

# The classes of the interaction model, in the order of its logits.
INTERACTION_LABELS = (
    "technical_issue",
    "performance_feedback",
    "viewer_request",
    "reaction",
    "other",
)
_RESULT_FIELDS = (*TASKS, "inference_error")
_INFERENCE_BATCH_SIZE = 10_000


def _open_session(path: Path):
    """Open an ONNX session, on a GPU if available. It is single-threaded because Spark runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    available = onnxruntime.get_available_providers()
    providers = [
        name
        for name in ("CUDAExecutionProvider", "CPUExecutionProvider")
        if name in available
    ]
    return onnxruntime.InferenceSession(str(path), options, providers)


class _TextNetwork:
    """An ONNX model paired with its subword tokenizer."""

    def __init__(self, folder: Path):
        self._tokenizer = load_tokenizer(
            (folder / "tokenizer.json").read_bytes(), MAX_TOKENS
        )
        self._session = _open_session(folder / "model.onnx")

    def run(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the model's first output and the attention mask."""
        encodings = self._tokenizer.encode_batch(list(texts))
        input_ids = np.array([encoding.ids for encoding in encodings], np.int64)
        mask = np.array([encoding.attention_mask for encoding in encodings], np.int64)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        return (
            self._session.run(
                None,
                {spec.name: inputs[spec.name] for spec in self._session.get_inputs()},
            )[0],
            mask,
        )


class _SequenceClassifier:
    """An end-to-end classifier that maps text to logits."""

    def __init__(self, folder: Path):
        self._network = _TextNetwork(folder / "interaction_model_onnx")

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        logits = self._network.run(texts)[0].astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def labels(self, texts: Sequence[str]) -> list[str]:
        return [
            INTERACTION_LABELS[index]
            for index in self._network.run(texts)[0].argmax(axis=1)
        ]


class _EmbeddingClassifier:
    """An encoder followed by masked mean pooling and a separately exported classification head."""

    def __init__(self, folder: Path, task: str):
        self._encoder = _TextNetwork(folder / f"{task}_encoder_onnx")
        self._head = _open_session(folder / f"{task}_classifier.onnx")
        self._labels = (
            (folder / f"{task}_labels.txt").read_text(encoding="utf-8").split("\n")
        )

    def _run(self, texts: Sequence[str]) -> list:
        vectors, mask = self._encoder.run(texts)
        pooled = np.einsum(
            "btd,bt->bd", vectors, mask / mask.sum(axis=1, keepdims=True).clip(1)
        )
        return self._head.run(
            None, {self._head.get_inputs()[0].name: pooled.astype(np.float32)}
        )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return class probabilities. The head may output either a matrix or one dict per row."""
        if len(self._head.get_outputs()) < 2:
            raise ValueError("the head was exported without probabilities")
        rows = self._run(texts)[1]
        return np.array(
            [list(row.values()) if isinstance(row, dict) else row for row in rows],
            np.float64,
        )

    def labels(self, texts: Sequence[str]) -> list[str]:
        """Return predicted labels. The head may output either class names or class indices."""
        return [
            pred if isinstance(pred, str) else self._labels[pred]
            for pred in self._run(texts)[0]
        ]


def _load_classifier(
    location: str, task: str
) -> _SequenceClassifier | _EmbeddingClassifier:
    """Load and smoke-test a classifier. Incompatible components would otherwise give every message the fallback."""
    folder = Path(
        SparkFiles.get(Path(location).name) if urlparse(location).scheme else location
    )
    try:
        model = (
            _SequenceClassifier(folder)
            if task == "interaction_type"
            else _EmbeddingClassifier(folder, task)
        )
        model.labels(["a", "a b"])
    except Exception as error:
        raise ModelLoadError(
            f"the {task} model in {location} cannot be loaded: {error}"
        ) from error
    return model


def _infer_in_batches(
    infer: Callable[[np.ndarray], np.ndarray], texts: np.ndarray, pass_size: int
) -> np.ndarray:
    """Run inference in length-sorted batches to minimize padding, and return the results in input order."""
    sort_order = np.argsort([len(text) for text in texts], kind="stable")
    results = [
        infer(texts[sort_order[start : start + pass_size]])
        for start in range(0, len(texts), pass_size)
    ]
    return np.concatenate(results)[np.argsort(sort_order)]


def _make_label_fn(
    location: str, pass_size: int
) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
    models = [_load_classifier(location, task) for task in TASKS]

    def predict_all_tasks(texts: np.ndarray) -> list[tuple]:
        return list(zip(*(model.labels(texts) for model in models), strict=True))

    def safe_predict(texts: np.ndarray) -> np.ndarray:
        null_labels = [(None,) * len(TASKS)]
        chunks = isolate_failures(predict_all_tasks, texts)
        return np.array(
            [
                (*labels, chunk.error)
                for chunk in chunks
                for labels in chunk.result or null_labels
            ],
            object,
        )

    return lambda texts: dict(
        zip(
            _RESULT_FIELDS,
            _infer_in_batches(safe_predict, texts, pass_size).T,
            strict=True,
        )
    )


def _make_probability_fn(
    location: str, task: str, pass_size: int
) -> Callable[[np.ndarray], np.ndarray]:
    model = _load_classifier(location, task)
    return lambda texts: _infer_in_batches(model.probabilities, texts, pass_size)


def _apply_to_message(infer: Callable[[Column], Column]) -> Column:
    return when(isnotnull("message"), infer(coalesce("message", lit(""))))


class ExportedModels:
    """Labels raw messages on the executors. Each Python worker loads the models once and caches them.

    ``location`` is either a shared storage URI, which Spark distributes to every executor, or a local path available
    on every node. ``pass_size`` is the maximum batch size of a forward pass.
    """

    def __init__(self, spark: SparkSession, location: str, pass_size: int = 64):
        location = location.rstrip("/")
        if urlparse(location).scheme:
            spark.sparkContext.addFile(location, recursive=True)
        for task in TASKS:
            _load_classifier(location, task)
        self._location = location
        self._pass_size = pass_size
        self._label = predict_batch_udf(
            partial(_make_label_fn, location, pass_size),
            return_type=StructType(
                [StructField(name, StringType()) for name in _RESULT_FIELDS]
            ),
            batch_size=_INFERENCE_BATCH_SIZE,
        )

    def label(self, messages: DataFrame) -> DataFrame:
        """Predict the three label columns from the raw ``message``."""
        label_columns = {task: normalize_label(f"_result.{task}") for task in TASKS}
        scored = messages.withColumn("_result", _apply_to_message(self._label))
        labelled = scored.withColumns(
            {**label_columns, "inference_error": col("_result.inference_error")}
        )
        return labelled.drop("_result").fillna(FALLBACK_LABELS)

    def with_probabilities(self, messages: DataFrame, task: str) -> DataFrame:
        """Add ``<task>_probabilities`` in class order; null for a null message."""
        probability_udf = predict_batch_udf(
            partial(_make_probability_fn, self._location, task, self._pass_size),
            return_type=ArrayType(DoubleType()),
            batch_size=_INFERENCE_BATCH_SIZE,
        )
        return messages.withColumn(
            f"{task}_probabilities", _apply_to_message(probability_udf)
        )
