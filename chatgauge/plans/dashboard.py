"""Queries for the snapshot store and the dashboard views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chatgauge.jobs.labelling import refresh_snapshots
from chatgauge.operators import snapshots
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.signals import READING_COLUMNS, SIGNAL_COLUMNS
from chatgauge.plans import inputs
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import read_repartitioned, read_table
from chatgauge.stores.snapshot_store import SnapshotTable
from chatgauge.stores.tables import CommitId


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode polled snapshots, dropping unparseable payloads and defaulting missing numeric fields to zero."""
    return snapshots.decode_snapshots(
        read_repartitioned(spark, data_dir, "signal_polls")
    )


def signal_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each polled snapshot for reports: time of day, rates to two decimal places and shares as percentages."""
    formatted = snapshots.format_readings(snapshot_read(spark, data_dir), "polled_at")
    return formatted.drop("cache_key", "polled_at", *READING_COLUMNS)


def dashboard_status(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build the six dashboard tiles from each topic's latest snapshot, with display text and alert status."""
    return snapshots.build_dashboard_tiles(
        snapshots.get_latest_polls(snapshot_read(spark, data_dir)),
        "polled_at",
        thresholds,
    )


def dashboard_trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 readings per topic for the dashboard chart."""
    points = snapshots.get_trailing_points(
        snapshot_read(spark, data_dir), "cache_key", ["polled_at", "poll_id"]
    )
    return points.selectExpr(
        "cache_key", "point_no", "poll_id", "polled_at", *SIGNAL_COLUMNS
    )


def dashboard_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the freshness of polled snapshots per topic against the five-second latency goal."""
    return snapshots.summarize_snapshot_freshness(
        read_repartitioned(spark, data_dir, "signal_polls")
    )


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the snapshot store from dashboard polls, then upsert each topic's latest batch.

    Polled snapshots do not record their source batch, so only upserted entries have a ``batch_start``.
    """
    store = SnapshotTable(spark, new_work_dir(spark, "snapshots"))
    latest_polls = snapshots.get_latest_polls(
        snapshot_read(spark, data_dir)
    ).withColumns(
        {
            "batch_start": expr("timestamp(NULL)"),
            "payload": snapshots.snapshot_payload(col("clock")),
        }
    )
    store.overwrite(latest_polls, CommitId("restore"))
    restored_keys = store.read().selectExpr("cache_key", "true AS restored")
    records = read_table(spark, data_dir, "chat_wire")
    refresh_snapshots(
        store, records, inputs.load_served_models(spark, data_dir), CommitId("refresh")
    )
    outcome = "CASE WHEN batch_start IS NULL THEN 'kept' WHEN restored THEN 'replaced' ELSE 'inserted' END AS outcome"
    merged = snapshots.decode_snapshots(store.read()).join(
        restored_keys, "cache_key", "left"
    )
    return merged.selectExpr("cache_key", outcome, *READING_COLUMNS)
