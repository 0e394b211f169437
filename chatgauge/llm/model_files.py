"""Save and load fitted models as NumPy archives on any Spark-accessible file system. Loading never executes code."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from chatgauge.sources.storage import Folder


def save_arrays(
    spark: SparkSession, folder: str, model_type: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Atomically write ``<folder>/<model_type>.npz``. Fails instead of overwriting an existing file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Folder(spark, folder).create(f"{model_type}.npz", buffer.getvalue())


def load_arrays(
    spark: SparkSession, folder: str, model_type: str
) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    model_dir = Folder(spark, folder)
    if not model_dir.holds(f"{model_type}.npz"):
        raise ValueError(f"{folder} holds no {model_type} model")
    with np.load(
        io.BytesIO(model_dir.read(f"{model_type}.npz")), allow_pickle=False
    ) as archive:
        return dict(archive)
