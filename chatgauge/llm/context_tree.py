"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

Each byte is split into eight binary decisions. Each *decision* is identified by the preceding bits and has its own
tree. A node at depth ``d`` represents a context of ``d`` bytes and counts the zeros and ones seen in that context. Its
weighted probability is the mean of its own Krichevsky-Trofimov estimate and the product of its children's weighted
probabilities, so the root is a mixture over all prunings. Training order does not matter, so counts are sufficient.

A *gram* packs a byte and its context into a little-endian integer, with the oldest byte lowest and the coded byte highest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    log,
    log2,
    sequence,
    shiftright,
    when,
)

from chatgauge.llm.scratch import Store

_NODE_KEYS = ["decision", "context"]
_STIRLING_SHIFT = 8


def code_lengths(grams: DataFrame, depth: int, store: Store) -> DataFrame:
    """Return ``key`` and ``bits``, the last byte's code length, per row of ``grams`` (``key``, ``gram``, ``count``).

    The model is trained on ``count`` occurrences of each gram; counts may be zero. A node has at most 256 children
    and a leaf at most 256 grams, so there are no hot keys even when the text is skewed.
    """
    symbol = f"(shiftright(gram, {8 * depth}) + 256)"
    context = f"gram & {256**depth - 1} AS context"
    decisions = grams.select(
        "*", explode(sequence(lit(0), lit(7))).alias("place")
    ).selectExpr(
        "key",
        "count",
        context,
        f"int(shiftright({symbol}, place + 1)) AS decision",
        f"getbit({symbol}, place) AS bit",
    )
    bit_counts = expr("sum(count * (1 - bit)) AS zeros"), expr(
        "sum(count * bit) AS ones"
    )
    levels = [
        store(decisions.groupBy(*_NODE_KEYS).agg(*bit_counts)).withColumns(
            {"weighted": _log_kt(), "stop": lit(1.0)}
        )
    ]
    for _ in range(depth):
        levels.append(store(_build_parent_level(levels[-1])))

    # Top-down pass: ``p0`` and ``p1`` accumulate each level's estimate; ``rest`` is the weight left for deeper levels.
    mixture = _mix_predictions(
        levels.pop().withColumns({"p0": lit(0.0), "p1": lit(0.0), "rest": lit(1.0)})
    )
    for level in reversed(levels):
        children = level.withColumn("parent", shiftright("context", 8))
        mixture = _mix_predictions(
            children.join(
                mixture.withColumnRenamed("context", "parent"), ["decision", "parent"]
            )
        )
    surprisal = -log2(when(col("bit") == 1, col("p1")).otherwise(col("p0")))
    return (
        decisions.join(mixture, _NODE_KEYS)
        .groupBy("key")
        .agg(F.sum(surprisal).alias("bits"))
    )


def _build_parent_level(level: DataFrame) -> DataFrame:
    """Aggregate nodes by parent, computing its log probability (``weighted``) and leaf posterior (``stop``)."""
    sums = [F.sum(name).alias(name) for name in ("zeros", "ones")]
    by_parent = level.groupBy("decision", shiftright("context", 8).alias("context"))
    nodes = by_parent.agg(*sums, F.sum("weighted").alias("split")).withColumn(
        "own", _log_kt()
    )
    weighted = (
        "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS weighted"
    )
    return nodes.selectExpr(
        *_NODE_KEYS, "zeros", "ones", weighted, "1 / (1 + exp(split - own)) AS stop"
    )


def _mix_predictions(nodes: DataFrame) -> DataFrame:
    weight = "rest * stop / (zeros + ones + 1)"
    prob_exprs = (
        f"p0 + {weight} * (zeros + 0.5D) AS p0",
        f"p1 + {weight} * (ones + 0.5D) AS p1",
    )
    return nodes.selectExpr(*_NODE_KEYS, *prob_exprs, "rest * (1 - stop) AS rest")


def _log_kt() -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = col("zeros"), col("ones")
    return (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def log_gamma(x: Column) -> Column:
    """Approximate the log-gamma function of a positive double using Stirling's series on a shifted argument."""
    z = x + _STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    rising_factorial = math.prod(
        (x + step for step in range(1, _STIRLING_SHIFT)), start=x
    )
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
