"""Latest-value stores: one JSON snapshot per key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, isnotnull, lit, when

from chatgauge.functions.times import MINUTE, format_utc_time
from chatgauge.operators.signals import (
    COUNT_COLUMNS,
    get_latest_per_key,
    sum_count_aggs,
    with_signals,
)
from chatgauge.operators.snapshots import KEY_PREFIX, snapshot_payload
from chatgauge.stores.tables import CommitId, MergeTable

_SNAPSHOT_COLUMNS = ("cache_key", "batch_start", "payload")


class SnapshotStore(Protocol):
    """Sink for rows of ``cache_key``, ``batch_start`` and ``payload``. Expects at most one row per key."""

    def upsert(self, entries: DataFrame, commit: CommitId) -> None:
        """Upsert each entry unless its key already has a later batch. Other keys are unchanged."""


class SnapshotTable:
    """Snapshot table on the shared file system. Snapshots from the live job also store their underlying counts."""

    def __init__(self, spark: SparkSession, path: str):
        counts_ddl = ", ".join(f"{count} bigint" for count in COUNT_COLUMNS)
        self._table = MergeTable(
            spark,
            path,
            f"cache_key string, batch_start timestamp, payload string, {counts_ddl}",
        )

    def read(self) -> DataFrame:
        """Read the current entries. Later commits do not affect the returned DataFrame."""
        return self._table.read().select(*_SNAPSHOT_COLUMNS)

    def add(self, counts: DataFrame, batch_seconds: int, commit: CommitId) -> None:
        """Idempotently merge one trigger's counts by ``topic`` and ``window_start``. No history is needed.

        Counts for an entry's current batch are added to it, a later batch replaces it, and earlier batches are
        ignored.
        """
        cache_key = concat(lit(KEY_PREFIX), "topic")
        updates = counts.select(
            cache_key, "window_start", lit(None).cast("string"), *COUNT_COLUMNS
        )
        batches = self._table.read().union(updates).groupBy("cache_key", "batch_start")
        totals = batches.agg(expr("max(payload) AS payload"), *sum_count_aggs())
        latest_df = with_signals(
            get_latest_per_key(totals, ["cache_key"], ["batch_start"]),
            Fraction(batch_seconds, MINUTE),
        )
        computed_payload = when(
            isnotnull("total_messages"),
            snapshot_payload(format_utc_time("batch_start")),
        )
        entries = latest_df.withColumn("payload", coalesce(computed_payload, "payload"))
        self._table.replace(self._table.periods(), entries, commit)

    def upsert(self, entries: DataFrame, commit: CommitId) -> None:
        """Upsert each entry unless its key already has a later batch. An update to the same batch replaces it."""
        self._merge(entries, commit, ["batch_start", "is_update"])

    def overwrite(self, entries: DataFrame, commit: CommitId) -> None:
        """Upsert each entry regardless of the stored batch time. Other keys are unchanged."""
        self._merge(entries, commit, ["is_update"])

    def _merge(self, entries: DataFrame, commit: CommitId, order_by: list[str]) -> None:
        updates = entries.selectExpr(*_SNAPSHOT_COLUMNS, "true AS is_update")
        combined_df = (
            self._table.read()
            .selectExpr("*", "false AS is_update")
            .unionByName(updates, allowMissingColumns=True)
        )
        self._table.replace(
            self._table.periods(),
            get_latest_per_key(combined_df, ["cache_key"], order_by),
            commit,
        )


class KeyValueSnapshots:
    """Snapshots in a key-value store such as Redis, written from the executors.

    ``connect`` returns a client with ``get(key)``, ``mset(mapping)`` and ``close()``. A payload contains only the time
    of day, so the full batch timestamp is stored separately under ``<key>:batch_start``.
    """

    def __init__(self, connect: Callable[[], Any]):
        self._connect = connect

    def upsert(self, entries: DataFrame, commit: CommitId) -> None:
        """Upsert each entry unless its key already has a later batch, using one connection per partition."""
        connect = self._connect

        def write_partition(rows: Iterator[Row]) -> None:
            client = connect()
            try:
                for key, batch_start, payload in rows:
                    stored_start = client.get(f"{key}:batch_start")
                    if stored_start is None or int(stored_start) <= batch_start:
                        client.mset({key: payload, f"{key}:batch_start": batch_start})
            finally:
                client.close()

        entries.selectExpr(
            "cache_key", "unix_seconds(batch_start)", "payload"
        ).foreachPartition(write_partition)
