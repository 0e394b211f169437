"""Helpers for reading corpus tables, assigning folds and packing passthrough columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from chatgauge.sources.tables import table_path

# Sentinel that replaces null ids when documents are sorted by id.
MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_columns(docs: DataFrame, without: Collection[str] = ()) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the non-text columns into a ``carried`` struct to avoid name clashes."""
    passthrough = struct(*map(_quoted_column, docs.drop("text", *without).columns))
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        passthrough.alias("carried"),
    )


def unpack_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse ``pack_columns``: select ``text`` and the ``carried`` fields in the column order of ``docs``."""
    return packed.select("carried.*", "text").select(*map(_quoted_column, docs.columns))


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
