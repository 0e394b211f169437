"""The common interface and error handling for the three labelling models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame

# Maximum sequence length of the served models, in tokens.
MAX_TOKENS = 512


class ModelLoadError(RuntimeError):
    """A model is missing or inconsistent. Raised when a labeler is constructed, before any message is read."""


class Labeler(Protocol):
    """Labels messages for emotion, toxicity and interaction type."""

    def label(self, messages: DataFrame) -> DataFrame:
        """Predict the three label columns from ``message``, and add ``inference_error``.

        Null messages and messages that fail inference get the fallback labels. Failures also record the error text.
        """


class InferenceResult(NamedTuple):
    """Either the result for ``size`` consecutive rows or the error for a single failed row."""

    size: int
    result: Any
    error: str | None


def isolate_failures(
    infer: Callable[[Sequence], Any], rows: Sequence
) -> Iterator[InferenceResult]:
    """Run ``infer`` on a batch, recursively bisecting it on error to isolate the failing rows.

    ``MemoryError`` does not indicate a bad row, so it is re-raised to fail the task and let Spark retry.
    """
    try:
        outcome = InferenceResult(len(rows), infer(rows), None)
    except MemoryError:
        raise
    except Exception as error:
        outcome = InferenceResult(len(rows), None, f"{type(error).__name__}: {error}")
    if outcome.error is None or len(rows) <= 1:
        yield outcome
    else:
        yield from isolate_failures(infer, rows[: len(rows) // 2])
        yield from isolate_failures(infer, rows[len(rows) // 2 :])
