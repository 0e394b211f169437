"""Pooling, scoring and losses over array columns, all in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    exp,
    get,
    greatest,
    lit,
    log,
    size,
    transform,
    when,
    zip_with,
)

from chatgauge.functions.common import ColumnOrName, as_column, bind_once

# Probabilities below this are reported as zero rather than as subnormal noise.
NEGLIGIBLE_PROBABILITY = 1e-300


def to_double_array(vector: ColumnOrName) -> Column:
    """Cast a vector to double precision."""
    return as_column(vector).cast("array<double>")


def total(values: ColumnOrName) -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors of equal length."""
    return total(zip_with(to_double_array(left), right, lambda a, b: a * b))


def vector_sum(vectors: ColumnOrName, dim: Column | int) -> Column:
    """Sum an array of ``dim``-dimensional vectors element-wise. Returns zeros for an empty array."""
    zeros = array_repeat(lit(0.0), dim)
    return aggregate(
        vectors, zeros, lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b)
    )


def _mean(vectors: ColumnOrName, dim: Column) -> Column:
    count = greatest(size(vectors), lit(1))
    return transform(vector_sum(vectors, dim), lambda value: value / count)


def mean_pool(vectors: ColumnOrName) -> Column:
    """Compute the element-wise mean of all token vectors."""
    return _mean(vectors, size(get(vectors, 0)))


def masked_mean_pool(vectors: ColumnOrName, mask: ColumnOrName) -> Column:
    """Compute the element-wise mean of the token vectors whose mask is 1. Returns zeros if there are none."""
    unmasked_vectors = F.filter(vectors, lambda _, position: get(mask, position) == 1)
    return bind_once(
        unmasked_vectors, lambda unmasked: _mean(unmasked, size(get(vectors, 0)))
    )


def first_token_pool(vectors: ColumnOrName) -> Column:
    """Return the vector of the start token."""
    return to_double_array(get(vectors, 0))


def max_pool(vectors: ColumnOrName) -> Column:
    """Compute the element-wise maximum of all token vectors."""
    return aggregate(
        vectors,
        first_token_pool(vectors),
        lambda acc, vector: zip_with(acc, vector, lambda a, b: greatest(a, b)),
    )


def argmax(scores: ColumnOrName) -> Column:
    """Return the 0-based index of the highest score, taking the first on a tie."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _shift_logits(logits: ColumnOrName) -> Column:
    """Subtract the maximum from each logit so that ``exp`` cannot overflow."""
    logits = to_double_array(logits)
    return bind_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda logit: logit - max_logit),
    )


def _exp(values: Column) -> Column:
    return transform(values, lambda value: exp(value))


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to class probabilities using a numerically stable softmax."""

    def normalize(weights: Column) -> Column:
        return bind_once(
            total(weights),
            lambda weight_sum: transform(weights, lambda weight: weight / weight_sum),
        )

    probabilities = bind_once(_exp(_shift_logits(logits)), normalize)
    return transform(
        probabilities, lambda p: when(p < NEGLIGIBLE_PROBABILITY, 0.0).otherwise(p)
    )


def cross_entropy(logits: ColumnOrName, label_index: ColumnOrName) -> Column:
    """Compute the negative log probability of the true class, working in log space to keep the result finite."""
    return bind_once(
        _shift_logits(logits),
        lambda shifted: log(total(_exp(shifted))) - get(shifted, label_index),
    )


def focal_loss(ce_loss: ColumnOrName, alpha: float, gamma: float) -> Column:
    """Compute focal loss from cross-entropy, down-weighting well-classified examples (Lin et al., 2017)."""
    ce_loss = as_column(ce_loss)
    return alpha * F.pow(1 - exp(-ce_loss), gamma) * ce_loss
