"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatgauge.plans import (
    corpus,
    dashboard,
    evaluation,
    history,
    ingest,
    live,
    scoring,
    signals,
    text,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingest,
        live,
        signals,
        dashboard,
        history,
        text,
        corpus,
        scoring,
        evaluation,
        training,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
