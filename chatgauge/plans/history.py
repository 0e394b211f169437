"""Audience reports and maintenance jobs for the chat history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatgauge.jobs import history as upkeep
from chatgauge.operators import audience, history
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.signals import READING_COLUMNS
from chatgauge.plans import inputs
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import read_table


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the six signals per video and day, per day and overall."""
    return history.signal_rollup(read_table(spark, data_dir, "chat_history"))


def video_summary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Summarize each video's time range, audience, peak load and minutes per alert type."""
    return history.video_summary(
        read_table(spark, data_dir, "chat_history"), thresholds
    )


def label_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day changes in the distribution of emotion, toxicity and interaction labels."""
    return history.label_trend(read_table(spark, data_dir, "chat_history"))


def returning_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning chatters per day across all videos."""
    return audience.returning_audience(read_table(spark, data_dir, "chat_history"))


def approx_unique_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct chatters per video and day, per day and overall."""
    return audience.approximate_chatters(read_table(spark, data_dir, "chat_history"))


def top_viewer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent viewer requests per video, for streamers to review."""
    return audience.get_top_requests(
        read_table(spark, data_dir, "chat_history"),
        inputs.read_lexicon(spark, data_dir),
    )


def signal_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly signal table from the full history in three incremental loads, replaying the last one.

    The loads overlap in time. Rows are bucketed by timestamp hash, so each is in exactly one regardless of scan order.
    """
    table = upkeep.hourly_signal_table(spark, new_work_dir(spark, "hourly-signals"))
    messages = read_table(spark, data_dir, "chat_history")
    load_bucket = expr(f"width_bucket(hash(ts), {-(2**31)}, {2**31}, 3)")
    for load_id in (1, 2, 3, 3):
        upkeep.load_signals(
            table, messages.filter(load_bucket == load_id), load_id=str(load_id)
        )
    return table.read().selectExpr(
        "video_id", "window_start AS hour_start", *READING_COLUMNS
    )


def history_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel messages with missing or fallback labels in a working copy of the history.

    The repair runs twice to simulate a scheduled job. It is idempotent, so the second run rewrites nothing.
    """
    models = inputs.load_served_models(spark, data_dir)
    table = upkeep.copy_history(
        read_table(spark, data_dir, "chat_history"), new_work_dir(spark, "history")
    )
    upkeep.repair_history(table, models)
    upkeep.repair_history(table, models)
    return table.read()


def history_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per message, with its original number of copies."""
    return upkeep.compact_history(
        read_table(spark, data_dir, "chat_history"), new_work_dir(spark, "history")
    )
