"""Distributed training with focal loss, which MLlib does not support.

Each step is one Spark job. Tasks compute partial gradients over their partition of the mini-batch, Spark sums them per
feature, and the driver applies one AdaGrad update. Mini-batch assignment depends only on ``row_id`` and the epoch, so
the model is the same, up to rounding, for any number of partitions and cores.

During training, the model is a matrix with one row per class, one column per feature, and a final bias column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, unwrap_udt, xxhash64

from chatgauge.frames import cached
from chatgauge.models.classifier import TextClassifier
from chatgauge.models.examples import Examples
from chatgauge.models.linear import Head
from chatgauge.models.token_vectors import sum_by_row
from chatgauge.operators.metrics import FOCAL_ALPHA, FOCAL_GAMMA

_LENGTH_POWER = 0.5
# Initial value of AdaGrad's squared-gradient accumulator. Damps updates to features seen in only one or two texts.
_DAMPING = 0.1


@dataclass(frozen=True)
class FocalSettings:
    """Hyperparameters for the loss ``-alpha * (1 - p) ** gamma * ln(p)`` and its optimizer.

    An epoch is one full pass over the data in ``steps_per_epoch`` mini-batches.
    """

    epochs: int = 6
    alpha: float = FOCAL_ALPHA
    gamma: float = FOCAL_GAMMA
    learning_rate: float = 2.0
    steps_per_epoch: int = 2
    seed: int = 42


def logit_gradient(
    logits: np.ndarray, labels: np.ndarray, alpha: float, gamma: float
) -> np.ndarray:
    """Return the gradient of each example's focal loss with respect to its logits."""
    probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    one_hot = labels[:, None] == np.arange(logits.shape[1])
    p = probabilities[one_hot].clip(1e-12, 1 - 1e-12)[:, None]
    return (
        alpha
        * (1 - p) ** (gamma - 1)
        * (gamma * p * np.log(p) - (1 - p))
        * (one_hot - probabilities)
    )


def _compute_partition_gradient(
    batches: Iterator[pa.RecordBatch], model: np.ndarray, settings: FocalSettings
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's gradient, omitting model columns whose gradient is all zeros."""
    gradient = np.zeros(model.T.shape)
    for batch in batches:
        lengths = batch["columns"].value_lengths().to_numpy()
        feature_ids = batch["columns"].flatten().to_numpy()
        row_indices = np.repeat(np.arange(batch.num_rows), lengths)
        scale = lengths.clip(1)[:, None] ** -_LENGTH_POWER
        logits = (
            sum_by_row(model, row_indices, feature_ids, batch.num_rows) * scale
            + model[:, -1]
        )
        grad_logits = logit_gradient(
            logits, batch["label_index"].to_numpy(), settings.alpha, settings.gamma
        )
        gradient[:-1] += sum_by_row(
            (grad_logits * scale).T, feature_ids, row_indices, len(gradient) - 1
        )
        gradient[-1] += grad_logits.sum(axis=0)
    nonzero_ids = np.flatnonzero(gradient.any(axis=1))
    class_gradients = {
        f"class_{index}": gradient[nonzero_ids, index] for index in range(len(model))
    }
    yield pa.record_batch({"feature": nonzero_ids, **class_gradients})


def _compute_gradient(
    df: DataFrame, model: np.ndarray, settings: FocalSettings
) -> np.ndarray:
    """Return the gradient of the loss summed over ``df``. The collected result is no larger than the model."""
    class_columns = [f"class_{index}" for index in range(len(model))]
    schema = ", ".join(
        ["feature bigint", *(f"{name} double" for name in class_columns)]
    )
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    partials = df.mapInArrow(
        lambda batches: _compute_partition_gradient(batches, model_bc.value, settings),
        schema,
    )
    feature_ids, *sums = (
        partials.groupBy("feature").sum(*class_columns).toArrow().columns
    )
    model_bc.unpersist()
    gradient = np.zeros_like(model)
    gradient[:, feature_ids.to_numpy()] = [values.to_numpy() for values in sums]
    return gradient


def fit_focal(
    examples: Examples,
    settings: FocalSettings = FocalSettings(),
    unseen_labels: Sequence[str] = (),
) -> list[TextClassifier]:
    """Train with focal loss and return the initial uniform model followed by a snapshot after each epoch.

    ``unseen_labels`` are additional classes to include in the model that have no training examples.
    """
    labels = [*examples.labels, *unseen_labels]
    model = np.zeros((len(labels), len(examples.vocabulary) + 1))
    squared_grad_sum = np.full(model.shape[1], _DAMPING)
    history = [model]
    feature_ids = unwrap_udt("features")["indices"].alias("columns")
    with cached(examples.rows.select("row_id", "label_index", feature_ids)) as train:
        for epoch in range(settings.epochs):
            batch_id = pmod(
                xxhash64(lit(settings.seed), lit(epoch), "row_id"),
                lit(settings.steps_per_epoch),
            )
            for step in range(settings.steps_per_epoch if examples.size else 0):
                gradient = _compute_gradient(
                    train.filter(batch_id == step).drop("row_id"), model, settings
                )
                squared_grad_sum += np.square(gradient).sum(axis=0)
                model = model - settings.learning_rate * gradient / np.sqrt(
                    squared_grad_sum
                )
            history.append(model)
    return [
        examples.classifier(
            Head(labels, coef[:, -1].tolist(), _LENGTH_POWER), coef[:, :-1]
        )
        for coef in history
    ]
