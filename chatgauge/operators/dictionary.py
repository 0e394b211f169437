"""Dictionary lookups for text tokens. Small dictionaries are inlined in the query plan and large ones are joined."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, transform
from pyspark.sql.pandas.types import to_arrow_schema

from chatgauge.frames import collect_if_small, join_null_safe
from chatgauge.functions.common import build_lookup

MAX_INLINE_ENTRIES = 50_000

# Number of hash buckets used to regroup a micro-batch's tokens by text after the lookup.
_STREAM_GROUPS = 1_024


class Dictionary(Protocol):
    """A lookup table with string keys."""

    def look_up(self, df: DataFrame, keys: Column, output: str) -> DataFrame:
        """Add ``output``, an array with the value for each element of ``keys``, or null where the key is missing."""


class InlineDictionary:
    """A small dictionary compiled into the query plan. It needs no shuffle and supports streaming."""

    def __init__(self, entries: Mapping[str, object], value_type: str):
        self._entries = entries
        self._value_type = value_type

    def look_up(self, df: DataFrame, keys: Column, output: str) -> DataFrame:
        """Add the values for ``keys`` using a projection."""
        return df.withColumn(
            output, transform(keys, build_lookup(self._entries, self._value_type))
        )


class JoinedDictionary:
    """A dictionary of any size, backed by a DataFrame with a unique ``key`` column and a ``value`` column.

    Each distinct text is looked up once, and each group holds only one text's tokens. Both joins shuffle both sides,
    so AQE can split partitions skewed by a very common word or a heavily repeated text. Streaming is also supported.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("key", "value")

    def look_up(self, df: DataFrame, keys: Column, output: str) -> DataFrame:
        """Add the values for ``keys`` using joins. A batch input is scanned twice."""
        if df.isStreaming:
            return self._look_up_in_stream(df, keys, output)
        keyed = df.withColumn("_keys", keys).withColumn(
            "_digest", expr("unhex(sha2(to_json(_keys), 256))")
        )
        distinct_texts = keyed.select("_digest", "_keys").distinct()
        lookup_results = (
            distinct_texts.selectExpr("_digest", "posexplode(_keys) AS (position, key)")
            .join(self._entries, "key", "left")
            .groupBy("_digest")
            .agg(
                expr(
                    "sort_array(collect_list(struct(position, value))).value AS _values"
                )
            )
        )
        values = expr("if(_keys IS NULL, NULL, coalesce(_values, array()))")
        joined = join_null_safe(keyed, lookup_results, ["_digest"], "left")
        return joined.withColumn(output, values).drop("_keys", "_digest", "_values")

    def _look_up_in_stream(self, df: DataFrame, keys: Column, output: str) -> DataFrame:
        """Look up keys with a stateless grouped map per micro-batch, since an aggregation would need a watermark."""
        rows = df.select(
            struct("*").alias("row"), keys.alias("keys"), expr("uuid() AS text_id")
        )
        # Explode each text into a header record holding the original row, followed by one record per key.
        exploded = rows.selectExpr(
            "*", "posexplode_outer(concat(array(NULL), keys)) AS (position, key)"
        ).selectExpr(
            "text_id",
            "position",
            "key",
            "if(coalesce(position, 0) = 0, row, NULL) AS row",
        )
        lookup_results = exploded.join(self._entries, "key", "left").drop("key")
        schema = lookup_results.selectExpr(
            "row", "array(value) AS found"
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def reassemble_rows(group):
            group = group.sort_by([("text_id", "ascending"), ("position", "ascending")])
            is_header = group["row"].is_valid().to_numpy()
            headers = group.filter(is_header)
            values = group["value"].filter(~is_header).combine_chunks()
            offsets = np.append(np.flatnonzero(is_header), len(group)) - np.arange(
                len(headers) + 1
            )
            value_lists = pa.ListArray.from_arrays(
                offsets, values, mask=headers["position"].is_null().combine_chunks()
            )
            return pa.table({"row": headers["row"], "found": value_lists}).cast(
                arrow_schema
            )

        grouped = lookup_results.withColumn(
            "part", expr(f"pmod(hash(text_id), {_STREAM_GROUPS})")
        ).groupBy("part")
        reassembled = grouped.applyInArrow(reassemble_rows, schema)
        return reassembled.select(
            col("row").withField(output, col("found")).alias("row")
        ).select("row.*")


def load_dictionary(
    entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> Dictionary:
    """Load ``key`` and ``value`` rows as an inline or joined dictionary, depending on size. Keys must be unique."""
    collected = collect_if_small(entries.select("key", "value"), max_inline)
    if collected is None:
        return JoinedDictionary(entries)
    mapping = dict(
        zip(collected["key"].to_pylist(), collected["value"].to_pylist(), strict=True)
    )
    return InlineDictionary(mapping, entries.schema["value"].dataType.simpleString())
