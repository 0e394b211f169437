"""Token vector lookup and pooling, the only step of a bag-of-tokens model that needs the vocabulary."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrow_udf,
    greatest,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from chatgauge.frames import collect_if_small
from chatgauge.functions.common import nested_literal
from chatgauge.functions.vectors import vector_sum
from chatgauge.models.labeler import ModelLoadError, isolate_failures
from chatgauge.operators.dictionary import JoinedDictionary

# 128 MiB of doubles in each Python worker.
MAX_BROADCAST_VALUES = 1 << 24


@dataclass(frozen=True)
class Pooling:
    """Pooling parameters. Each output dimension is ``bias + sum / token_count ** length_power``.

    Texts with more than ``max_tokens`` tokens produce an inference error.
    """

    bias: list[float]
    length_power: list[float]
    max_tokens: int | None = None

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return len(self.bias)


class TokenVectors(Protocol):
    """A lookup from token to fixed-size vector. Out-of-vocabulary tokens map to the zero vector."""

    def with_bag(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add the struct column ``bag`` with the fields ``pooled``, ``token_count`` and ``error``.

        The pooled vector is null if the text is null or pooling fails.
        """


def lookup_token_ids(
    texts: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and token ID of each in-vocabulary token in a batch of tokenized texts."""
    token_ids = pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(
        np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices[token_ids >= 0], token_ids[token_ids >= 0]


def sum_by_row(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    column_indices: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Sum the matrix columns at ``column_indices`` into ``num_rows`` output rows, grouped by ``row_indices``.

    Each row is summed in token order, so its result is independent of the rest of the batch. Dimensions are
    processed one at a time, so intermediate memory does not grow with the vector size.
    """
    sums = np.zeros((num_rows, len(matrix)))
    for dimension, values in enumerate(matrix):
        sums[:, dimension] = np.bincount(row_indices, values[column_indices], num_rows)
    return sums


def _pool(
    texts: pa.ListArray, vocabulary: pa.Array, matrix: np.ndarray, pooling: Pooling
) -> pa.ListArray:
    token_counts = texts.value_lengths().fill_null(0).to_numpy()
    if pooling.max_tokens is not None and (token_counts > pooling.max_tokens).any():
        raise ValueError(f"more than {pooling.max_tokens} tokens")
    sums = sum_by_row(matrix, *lookup_token_ids(texts, vocabulary), len(texts))
    pooled = (
        sums / token_counts.clip(1)[:, None] ** np.array(pooling.length_power)
        + pooling.bias
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * pooling.width
    return pa.ListArray.from_arrays(offsets, pooled.ravel(), mask=texts.is_null())


def _pool_token_batch(
    texts: pa.ListArray, vocabulary: pa.Array, matrix: np.ndarray, pooling: Pooling
) -> pa.StructArray:
    chunks = list(
        isolate_failures(lambda batch: _pool(batch, vocabulary, matrix, pooling), texts)
    )
    pooled = [
        pa.nulls(chunk.size, pa.list_(pa.float64())) if chunk.error else chunk.result
        for chunk in chunks
    ]
    errors = [
        pa.repeat(pa.scalar(chunk.error, pa.string()), chunk.size) for chunk in chunks
    ]
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(pooled), texts.value_lengths(), pa.concat_arrays(errors)],
        ["pooled", "token_count", "error"],
    )


class _BroadcastVectors:
    """Token vectors broadcast to every worker. Texts are pooled one Arrow batch at a time, without a shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: pa.Array,
        matrix: np.ndarray,
        pooling: Pooling,
    ):
        """``matrix`` has one row per dimension and one column per token."""
        if not np.isfinite(matrix).all():
            raise ModelLoadError(
                "a vector holds a null or infinite value, or does not fit the weights"
            )
        vectors_bc = spark.sparkContext.broadcast(
            (vocabulary, np.ascontiguousarray(matrix, np.float64))
        )

        @arrow_udf("pooled array<double>, token_count int, error string")
        def pool_token_vectors(texts: pa.Array) -> pa.Array:
            return _pool_token_batch(texts, *vectors_bc.value, pooling)

        self._pool_token_vectors = pool_token_vectors

    def with_bag(self, df: DataFrame, tokens: Column) -> DataFrame:
        return df.withColumn("bag", self._pool_token_vectors(tokens))


class _JoinedVectors:
    """Token vectors looked up with a join, which scales to any vocabulary size."""

    def __init__(self, entries: DataFrame, pooling: Pooling):
        if not entries.filter(
            f"size(vector) != {pooling.width} OR exists(vector, value -> value IS NULL)"
        ).isEmpty():
            raise ModelLoadError(
                "a vector holds a null value, or does not fit the weights"
            )
        self._dictionary = JoinedDictionary(
            entries.selectExpr("token AS key", "vector AS value")
        )
        token_count = array_size("_vectors")
        bias, power = (
            nested_literal(values, "array<double>")
            for values in (pooling.bias, pooling.length_power)
        )
        pooled = transform(
            vector_sum(array_compact("_vectors"), pooling.width),
            lambda total, i: total / F.pow(greatest(token_count, lit(1)), power[i])
            + bias[i],
        )
        error = when(
            token_count > lit(pooling.max_tokens),
            f"ValueError: more than {pooling.max_tokens} tokens",
        )
        fields = {
            "pooled": when(isnull(error), pooled),
            "token_count": token_count,
            "error": error,
        }
        self._bag = struct(*(value.alias(name) for name, value in fields.items()))

    def with_bag(self, df: DataFrame, tokens: Column) -> DataFrame:
        return (
            self._dictionary.look_up(df, tokens, "_vectors")
            .withColumn("bag", self._bag)
            .drop("_vectors")
        )


def load_token_vectors(
    entries: DataFrame, pooling: Pooling, max_values: int = MAX_BROADCAST_VALUES
) -> TokenVectors:
    """Build a broadcast or join lookup, depending on the size of ``entries``.

    ``entries`` must have a unique ``token`` column and a ``vector`` column of doubles.
    """
    table = collect_if_small(entries, max_values // pooling.width)
    if table is None:
        return _JoinedVectors(entries, pooling)
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    if len(values) != table.num_rows * pooling.width:
        raise ModelLoadError(f"every token needs a vector of {pooling.width} values")
    matrix = values.reshape(table.num_rows, pooling.width).T
    return _BroadcastVectors(
        entries.sparkSession, table["token"].combine_chunks(), matrix, pooling
    )


def distribute_token_vectors(
    spark: SparkSession, vocabulary: pa.Array, matrix: np.ndarray, pooling: Pooling
) -> TokenVectors:
    """Build a broadcast or join lookup, depending on the size of the ``(dimensions, tokens)`` matrix."""
    if matrix.size <= MAX_BROADCAST_VALUES:
        return _BroadcastVectors(spark, vocabulary, matrix, pooling)
    return _JoinedVectors(
        spark.createDataFrame(
            pa.table({"token": vocabulary, "vector": list(matrix.T)})
        ),
        pooling,
    )
