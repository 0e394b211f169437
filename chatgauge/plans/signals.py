"""Signals, alerts and episodes per video and one-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatgauge.functions.labels import TASKS
from chatgauge.functions.links import VideoSite
from chatgauge.operators import alerts, episodes, signals
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.archive import extract_messages
from chatgauge.operators.snapshots import get_trailing_points
from chatgauge.operators.wire import decode_records
from chatgauge.plans import inputs
from chatgauge.sources.tables import read_repartitioned, read_table


def signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the labels of each stored message and flag the signals it contributes to."""
    flagged_df = signals.flag_messages(read_table(spark, data_dir, "chat_history"))
    return flagged_df.selectExpr("id", "video_id", "ts", *TASKS, *signals.FLAG_COLUMNS)


def window_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six signals per video and one-minute window of chat history."""
    return signals.window_signals(read_table(spark, data_dir, "chat_history"))


def signal_alerts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate the alert status of each signal per video and one-minute window."""
    return alerts.evaluate_alerts(
        window_signals(spark, data_dir), ["video_id", "window_start"], thresholds
    )


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals for each video's latest one-minute window."""
    return signals.get_latest_per_key(window_signals(spark, data_dir), ["video_id"])


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's last 60 non-empty one-minute windows, numbered for charting."""
    return get_trailing_points(
        window_signals(spark, data_dir), "video_id", ["window_start"]
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the start, end and peak of each toxic attack and viral moment."""
    return episodes.alert_episodes(window_signals(spark, data_dir), thresholds)


def toxic_attack_authors(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the top five authors by toxic message count in each toxic attack, for moderator review."""
    return episodes.attack_authors(
        read_table(spark, data_dir, "chat_history"), thresholds
    )


def viral_highlights(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the clip offsets of each video's top three viral moments by peak engagement, for video editors."""
    return episodes.viral_highlights(window_signals(spark, data_dir), thresholds)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes and videos that would have alerted at each of 21 candidate thresholds per signal."""
    return alerts.threshold_sweep(window_signals(spark, data_dir))


def signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each signal across all videos and windows, to guide threshold tuning."""
    return alerts.signal_percentiles(window_signals(spark, data_dir))


def batch_signals_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals per topic and arrival minute using the legacy definition (per-second rates)."""
    labelled_df = inputs.load_served_models(spark, data_dir).label(
        decode_records(read_repartitioned(spark, data_dir, "chat_wire"))
    )
    batches_df = signals.compute_per_second_signals(
        labelled_df, ["topic"], "arrived_at"
    )
    return batches_df.selectExpr(
        "topic", "window_start AS batch_start", *signals.READING_COLUMNS
    )


def archive_replay_signals(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(),
    site: VideoSite = inputs.ARCHIVED_SITE,
) -> DataFrame:
    """Replay archived poll responses end to end into per-minute signals with toxic and viral alert flags."""
    captures_df = read_table(spark, data_dir, "captures")
    pages_df = read_repartitioned(spark, data_dir, "chat_pages")
    messages_df = extract_messages(captures_df, pages_df, site)
    signals_df = signals.window_signals(
        inputs.load_served_models(spark, data_dir).label(messages_df)
    )
    return signals_df.drop("window_end").withColumns(
        {
            "toxic_attack": thresholds.exceeded(signals.TOXIC_PRESSURE),
            "viral_moment": thresholds.exceeded(signals.ENGAGEMENT_HEAT),
        }
    )
