"""Read-only reports and charts over the message and signal history written by the live job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatgauge.functions.times import format_utc_time
from chatgauge.models.stored import StoredModels
from chatgauge.operators import (
    alerts,
    audience,
    episodes,
    history,
    model_checks,
    signals,
)
from chatgauge.operators.lexicon import load_lexicon
from chatgauge.operators.snapshots import CHART_POINTS, get_trailing_points
from chatgauge.sources.storage import Folder
from chatgauge.sources.tables import read_table
from chatgauge.streaming.live import LiveTables

logger = logging.getLogger(__name__)

_MESSAGE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "signal_flags": signals.flag_messages,
    "window_signals": signals.window_signals,
    "toxic_attack_authors": episodes.attack_authors,
    "history_rollup": history.signal_rollup,
    "video_summary": history.video_summary,
    "label_trend_daily": history.label_trend,
    "history_replay_cleanup": history.drop_replayed,
    "returning_audience": audience.returning_audience,
    "approx_unique_chatters": audience.approximate_chatters,
}
_MINUTE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "signal_alerts": lambda minute_signals: alerts.evaluate_alerts(
        minute_signals, ["video_id", "window_start"]
    ),
    "latest_signals": lambda minute_signals: signals.get_latest_per_key(
        minute_signals, ["video_id"]
    ),
    "trailing_history": lambda minute_signals: get_trailing_points(
        minute_signals, "video_id", ["window_start"]
    ),
    "alert_episodes": episodes.alert_episodes,
    "viral_highlights": episodes.viral_highlights,
    "threshold_sweep": alerts.threshold_sweep,
    "signal_percentiles": alerts.signal_percentiles,
}
_REFERENCE_TABLE_REPORTS: dict[
    str, Callable[[DataFrame, Callable[[str], DataFrame]], DataFrame]
] = {
    "top_viewer_requests": lambda messages, read: audience.get_top_requests(
        messages, load_lexicon(read("lexicon"))
    ),
    "lexicon_gap_report": lambda messages, read: model_checks.find_unknown_tokens(
        messages, load_lexicon(read("lexicon")), read("model_tokens")
    ),
    "raw_vs_clean_labels": lambda messages, read: model_checks.compare_raw_and_cleaned_labels(
        messages,
        load_lexicon(read("lexicon")),
        StoredModels(read("model_tokens"), read("model_heads")),
    ),
    "model_swap_backtest": lambda messages, read: model_checks.backtest_model_swap(
        messages, StoredModels(read("model_tokens"), read("model_heads"))
    ),
}
REPORTS = (*_MESSAGE_REPORTS, *_MINUTE_REPORTS, *_REFERENCE_TABLE_REPORTS)


def require_live_tables(spark: SparkSession, live_output: str) -> LiveTables:
    """Return the live job's tables. Raise if the directory is missing, since it would silently read as empty."""
    if not Folder(spark, live_output).exists():
        raise ValueError(f"no live job has written to {live_output}")
    return LiveTables.under(spark, live_output)


def build_live_report(
    spark: SparkSession,
    live_output: str,
    name: str,
    data_dir: str | None = None,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Build one of :data:`REPORTS` from the messages that arrived in the date range, using their stored labels.

    Reports that clean or score text also require ``data_dir``, for the lexicon and the model tables.
    """
    if name not in REPORTS:
        raise ValueError(f"choose a report from {list(REPORTS)}, not {name!r}")
    messages = (
        require_live_tables(spark, live_output)
        .messages.read(start_date, end_date)
        .select(*history.HISTORY_COLUMNS)
    )
    if name in _MESSAGE_REPORTS:
        return _MESSAGE_REPORTS[name](messages)
    if name in _MINUTE_REPORTS:
        return _MINUTE_REPORTS[name](signals.window_signals(messages))
    if data_dir is None:
        raise ValueError(
            f"{name} needs a data folder with the lexicon and the model tables"
        )
    return _REFERENCE_TABLE_REPORTS[name](
        messages, lambda table_name: read_table(spark, data_dir, table_name)
    )


def build_live_chart(
    spark: SparkSession,
    live_output: str,
    topics: Sequence[str] | None = None,
    points: int = CHART_POINTS,
) -> DataFrame:
    """Return the latest stored batches for each of ``topics`` (default: all), numbered from oldest to newest.

    A requested topic with no data produces no rows and logs a warning.
    """
    history = require_live_tables(spark, live_output).signals
    batches = history.read(newest=points).withColumnRenamed(
        "window_start", "batch_start"
    )
    if topics is not None:
        topic_filter = col("topic").isin(list(topics))
        batches = batches.filter(topic_filter)
        for topic in sorted(
            set(topics)
            - {
                row["topic"]
                for row in history.stored_keys().filter(topic_filter).collect()
            }
        ):
            logger.warning("nothing is stored for the topic %r", topic)
    chart = get_trailing_points(batches, "topic", ["batch_start"], points).withColumn(
        "clock", format_utc_time("batch_start")
    )
    return chart.select(
        "topic", "point_no", "batch_start", "clock", *signals.READING_COLUMNS
    )
