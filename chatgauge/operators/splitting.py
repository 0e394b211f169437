"""A deterministic, hash-based train/test split with an exact test size."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

TEST_FRACTION = Fraction(1, 5)
SEED = 42

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def _find_hash_threshold(hashes: DataFrame, fraction: Fraction) -> int | None:
    """Find a threshold with exactly ``ceil(fraction * n)`` of the n distinct 64-bit hashes at or below it.

    Uses radix selection: each pass builds a histogram of the next 16 bits and keeps the bucket containing the
    threshold, so it collects at most 65,536 counts and the hashes are never sorted.
    """
    candidates, target_rank = hashes, None
    for shift in (48, 32, 16, 0):
        prefix = f"shiftright(ticket, {shift})"
        histogram = (
            candidates.groupBy(expr(f"{prefix} AS prefix"))
            .count()
            .toArrow()
            .sort_by("prefix")
        )
        counts = histogram["count"].to_numpy()
        if target_rank is None:
            target_rank = math.ceil(fraction * int(counts.sum()))
        if target_rank == 0:
            return None
        cumulative_counts = np.cumsum(counts)
        bucket_index = int(np.searchsorted(cumulative_counts, target_rank))
        bucket = histogram["prefix"][bucket_index].as_py()
        if cumulative_counts[bucket_index] == target_rank:
            return ((bucket + 1) << shift) - 1
        target_rank -= int(cumulative_counts[bucket_index] - counts[bucket_index])
        candidates = hashes.filter(f"{prefix} = {bucket}")
    raise ValueError("row_id must be unique to split rows exactly")


def split_rows(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for the ``ceil(test_fraction * n)`` lowest ``row_id`` hashes, otherwise 'train'.

    Hashing a single long is collision-free, so there are no ties. The ids are scanned two or three times, so
    ``df`` should be cheap to recompute.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    row_hash = expr(f"xxhash64({seed:d}L, bigint(row_id))")
    threshold = _find_hash_threshold(df.select(row_hash.alias("ticket")), test_fraction)
    return df.withColumn(
        "split_name", when(row_hash <= lit(threshold), "test").otherwise("train")
    )
