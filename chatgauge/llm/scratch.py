"""Materialise intermediate tables on shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from chatgauge.sources.storage import Folder, new_work_dir

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULT_STORE: ContextVar[Store | None] = ContextVar("result_store", default=None)


def _write(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Shuffle files are deleted immediately instead of at the next GC."""
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def lasting(frame: DataFrame) -> DataFrame:
    """Materialise a table that backs an operator's result. Outside a ``consuming`` block, it is never deleted."""
    store = _RESULT_STORE.get()
    return (
        store(frame)
        if store
        else _write(frame, new_work_dir(frame.sparkSession, "corpus"))
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises temporary tables, which are deleted when the context exits."""
    parent, _, name = new_work_dir(spark, "scratch").rpartition("/")
    paths = []

    def store(frame: DataFrame) -> DataFrame:
        paths.append(f"{parent}/{name}/{len(paths)}")
        return _write(frame, paths[-1])

    try:
        yield store
    finally:
        Folder(spark, parent).discard(name)


@contextmanager
def consuming(spark: SparkSession) -> Iterator[None]:
    """Delete the tables backing this block's operator results on exit. Write the results out inside the block.

    For the two deduplication operators, these tables hold a compressed copy of the whole corpus.
    """
    with scratch(spark) as store:
        token = _RESULT_STORE.set(store)
        try:
            yield
        finally:
            _RESULT_STORE.reset(token)
