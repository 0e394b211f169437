"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    from_json,
    get,
    lit,
    pmod,
    transform,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark otherwise re-evaluates an expression at every reference, and for every element inside an array lambda.
    """
    return get(transform(array(value), lambda bound: func(bound)), 0)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal. Catalyst constant-folds the parse into a single plan node."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def build_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Compile a small mapping to a lookup expression that returns null for missing keys.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, object]] = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = nested_literal(buckets, f"array<map<string, {value_type}>>")

    def look_up(key: Column) -> Column:
        bucket_index = pmod(crc32(key), lit(len(buckets))).cast("int")
        return try_element_at(get(hash_table, bucket_index), key)

    return look_up
