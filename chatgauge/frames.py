"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    expr,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 << 20

Result = TypeVar("Result")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Catalyst prunes from any plan that uses it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in struct_type)
        )
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame. Rows are embedded in the plan via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), frames)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect to an Arrow table, or return ``None`` if over ``max_rows``. Fetches at most ``max_rows + 1`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Collect a small DataFrame, such as a label list. Raises instead of truncating if it exceeds ``max_rows``."""
    table = collect_if_small(frame, max_rows)
    if table is None:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return table.to_pylist()


def broadcast_if_small(
    frame: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure a DataFrame's row count and byte size, and add a broadcast hint if both are within the limits."""

    def estimate_bytes(name: str, dtype: str) -> Column:
        if dtype in ("string", "binary"):
            return octet_length(frame[name])
        return octet_length(to_json(frame[name])) if "<" in dtype else lit(8)

    row_count, *column_bytes = frame.agg(
        count("*"), *(F.sum(estimate_bytes(*column)) for column in frame.dtypes)
    ).first()
    return (
        broadcast(frame)
        if row_count <= max_rows and sum(filter(None, column_bytes)) <= max_bytes
        else frame
    )


def with_column_no_pushdown(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while blocking predicate pushdown on it.

    Catalyst pushes a filter below a projection by inlining the expression, which evaluates it twice. It cannot
    push that filter below a generator.
    """
    return frame.withColumn(name, explode(array(value)))


def filter_without_pushdown(frame: DataFrame, condition: str) -> DataFrame:
    """Filter a DataFrame while blocking predicate pushdown.

    The upstream plan is then computed once, and all consumers of the DataFrame can reuse its scan and shuffle.
    """
    return (
        with_column_no_pushdown(frame, "_keep", expr(condition))
        .where("_keep")
        .drop("_keep")
    )


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with the 1-based row number in ``place``.

    Spark applies the rank limit in each task before the shuffle, so even a skewed group shuffles only ``n`` rows
    per task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("place", row_number).where(f"place <= {n:d}")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def run_in_parallel(
    work: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run ``work`` in one thread per name, overlapping independent Spark jobs to improve cluster utilization."""
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {name: pool.submit(inherit_context(work), name) for name in names}
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def alongside(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run ``work`` in a background thread and wait for it on exit. Errors from the ``with`` block take precedence."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
    future.result()
