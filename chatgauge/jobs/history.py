"""Maintenance jobs for the stored history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatgauge.functions.times import DAY, HOUR
from chatgauge.models.labeler import Labeler
from chatgauge.operators.history import drop_replayed, needs_relabelling, relabel
from chatgauge.sources.storage import write_and_read
from chatgauge.sources.tables import SCHEMAS
from chatgauge.stores.signal_table import SignalTable
from chatgauge.stores.tables import CommitId, MergeTable

WEEK = 7 * DAY


def hourly_signal_table(spark: SparkSession, path: str) -> SignalTable:
    """Return a handle to the reporting table of signals per video and hour. The table may not exist yet."""
    return SignalTable(spark, path, ["video_id"], HOUR, period_seconds=WEEK)


def load_signals(table: SignalTable, messages: DataFrame, load_id: str) -> None:
    """Add a batch of labelled messages to a signal table. Idempotent for a given ``load_id``."""
    table.add(messages, CommitId(f"load-{load_id}"))


def repairable_history(spark: SparkSession, path: str) -> MergeTable:
    """Return a handle to a message history table that supports in-place updates. The table may not exist yet."""
    return MergeTable(
        spark, path, f"{SCHEMAS['chat_history']}, relabelled boolean", "ts", WEEK
    )


def copy_history(history: DataFrame, path: str) -> MergeTable:
    """Write a working copy of the history, unless one already exists at ``path``."""
    table = repairable_history(history.sparkSession, path)
    table.replace(
        table.periods_of(history),
        history.withColumn("relabelled", lit(False)),
        CommitId("copy"),
    )
    return table


def repair_history(table: MergeTable, labeler: Labeler) -> int:
    """Relabel messages with missing or fallback labels, and return the number of periods rewritten."""
    periods = table.periods_of(table.read().filter(needs_relabelling()))
    if periods:
        table.replace(
            periods,
            relabel(table.read(periods), labeler),
            CommitId(f"repair-{uuid.uuid4().hex}"),
        )
    return len(periods)


def compact_history(history: DataFrame, output: str) -> DataFrame:
    """Write the history to ``output``, dropping duplicates caused by replayed batches and repeated scrapes."""
    return write_and_read(drop_replayed(history), output)
