"""Streaming plans that run each job until all records in the recorded topics are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatgauge.functions.labels import TASKS
from chatgauge.functions.times import DAY, MINUTE
from chatgauge.jobs.corpus import read_chat_corpus
from chatgauge.jobs.reports import build_live_chart, build_live_report
from chatgauge.jobs.training import train_labelers
from chatgauge.models.classifier import TrainedModels
from chatgauge.operators.history import HISTORY_COLUMNS
from chatgauge.operators.signals import READING_COLUMNS, flag_messages
from chatgauge.operators.snapshots import KEY_PREFIX, decode_snapshots
from chatgauge.operators.wire import POSITION_COLUMNS
from chatgauge.plans import inputs
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import read_table
from chatgauge.stores.episode_table import EpisodeTable
from chatgauge.stores.message_history import MessageHistory
from chatgauge.stores.signal_table import SignalTable
from chatgauge.stores.tables import AppendTable
from chatgauge.streaming import drills, monitoring, windows
from chatgauge.streaming.dedup import FirstArrivalTable
from chatgauge.streaming.live import LiveTables, run_live_job, store_messages
from chatgauge.streaming.replay import ReplayRate


def chat_stream_source(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Summarize a rate-limited read of each topic partition from its earliest offset, including missing offsets."""
    work_dir = new_work_dir(spark, "offsets")
    offset_table = monitoring.get_offset_table(spark, f"{work_dir}/offsets")
    records = inputs.open_recorded_topics(spark, data_dir, pace).stream()
    monitoring.track_offsets(records, offset_table, f"{work_dir}/checkpoint")
    return offset_table.read()


def _run_live_job(spark: SparkSession, data_dir: str, pace: ReplayRate) -> str:
    """Run the live job to the end of the recorded topics and return its output directory."""
    models = inputs.load_served_models(spark, data_dir)
    work_dir = new_work_dir(spark, "live")
    source = inputs.open_recorded_topics(spark, data_dir, pace)
    run_live_job(source, models, work_dir, f"{work_dir}/checkpoint", period_seconds=DAY)
    return work_dir


def _build_live_tables(
    spark: SparkSession, data_dir: str, pace: ReplayRate
) -> LiveTables:
    return LiveTables.under(spark, _run_live_job(spark, data_dir, pace))


def live_signals_stream(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Run the full live job and return its signal history, one row per topic and two-second batch."""
    batches = _build_live_tables(spark, data_dir, pace).signals.read()
    return batches.selectExpr("topic", "window_start AS batch_start", *READING_COLUMNS)


def live_chat_history_stream(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Write each streamed record and its three labels to the message history, and return the stored rows."""
    models = inputs.load_served_models(spark, data_dir)
    work_dir = new_work_dir(spark, "live")
    history = MessageHistory(spark, f"{work_dir}/messages")
    store_messages(
        inputs.open_recorded_topics(spark, data_dir, pace).stream(),
        models,
        history,
        f"{work_dir}/checkpoint",
    )
    return history.read().selectExpr(*HISTORY_COLUMNS)


def live_snapshot_stream(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Run the live job and return each topic's latest batch, decoded from its JSON snapshot."""
    return decode_snapshots(
        _build_live_tables(spark, data_dir, pace).snapshots.read()
    ).drop("batch_start")


def live_dashboard_chart(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Run the live job and return the last 60 stored batches per topic for the dashboard chart."""
    return build_live_chart(spark, _run_live_job(spark, data_dir, pace))


def live_history_report(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Run the live job and roll up the six signals of its stored messages per video and day, per day and overall."""
    return build_live_report(
        spark, _run_live_job(spark, data_dir, pace), "history_rollup"
    )


def _compute_history_totals(tables: LiveTables) -> DataFrame:
    """Aggregate the message and signal histories per topic. A topic missing from one side gets nulls for that side."""
    message_totals = (
        flag_messages(tables.messages.read())
        .groupBy("topic")
        .agg(
            expr("count(*) AS stored_messages"),
            expr("count_if(is_toxic) AS toxic_messages"),
            expr("count(DISTINCT partition_no, record_offset) AS distinct_records"),
        )
    )
    signal_totals = (
        tables.signals.read()
        .groupBy("topic")
        .agg(
            expr("count(*) AS signal_rows"),
            expr("sum(total_messages) AS signal_total"),
            expr("max(window_start) AS last_batch_start"),
        )
    )
    return message_totals.join(signal_totals, "topic", "full")


def live_stream_resume(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate(least_triggers=2)
) -> DataFrame:
    """Stop the live job halfway, restart it from its checkpoint and return the stored totals per topic."""
    models = inputs.load_served_models(spark, data_dir)
    tables = drills.run_restart_drill(
        inputs.open_recorded_topics(spark, data_dir, pace), models
    )
    snapshots = decode_snapshots(tables.snapshots.read()).selectExpr(
        f"substring(cache_key, {len(KEY_PREFIX) + 1}) AS topic",
        "total_messages AS snapshot_total",
    )
    return (
        _compute_history_totals(tables)
        .drop("distinct_records")
        .join(snapshots, "topic", "left")
    )


def live_stream_sink_failure(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Return stored totals per topic after a live run with an unavailable snapshot store and a failed history write."""
    models = inputs.load_served_models(spark, data_dir)
    tables = drills.run_sink_failure_drill(
        inputs.open_recorded_topics(spark, data_dir, pace), models
    )
    return _compute_history_totals(tables).drop("toxic_messages", "last_batch_start")


def stream_window_signals(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Compute live signals per video and event-time minute. Records over two minutes late go to a dead-letter table."""
    models = inputs.load_served_models(spark, data_dir)
    work_dir = new_work_dir(spark, "window-signals")
    signal_table = SignalTable(
        spark, f"{work_dir}/minutes", ["video_id"], MINUTE, period_seconds=DAY
    )
    dead_letter_table = AppendTable(
        spark, f"{work_dir}/set_aside", windows.DEAD_LETTER_SCHEMA
    )
    records = inputs.open_recorded_topics(spark, data_dir, pace).stream()
    windows.track_window_signals(
        records, models, signal_table, f"{work_dir}/checkpoint", dead_letter_table
    )
    return signal_table.read()


def stream_sliding_signals(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Compute live signals per topic over a 60-second window that slides every five seconds."""
    models = inputs.load_served_models(spark, data_dir)
    work_dir = new_work_dir(spark, "sliding-signals")
    signal_table = SignalTable(
        spark,
        f"{work_dir}/windows",
        ["topic"],
        MINUTE,
        slide_seconds=windows.SLIDE_SECONDS,
        period_seconds=DAY,
    )
    records = inputs.open_recorded_topics(spark, data_dir, pace).stream()
    windows.track_window_signals(
        records, models, signal_table, f"{work_dir}/checkpoint"
    )
    return signal_table.read()


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Detect toxic attacks and viral moments in the stream, returning one row per alert episode."""
    models = inputs.load_served_models(spark, data_dir)
    work_dir = new_work_dir(spark, "alert-episodes")
    signal_table = SignalTable(
        spark, f"{work_dir}/minutes", ["video_id"], MINUTE, period_seconds=DAY
    )
    episode_table = EpisodeTable(spark, f"{work_dir}/episodes")
    records = inputs.open_recorded_topics(spark, data_dir, pace).stream()
    windows.track_alert_episodes(
        records, models, signal_table, episode_table, f"{work_dir}/checkpoint"
    )
    return episode_table.read()


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Deduplicate publisher retries in the stream, keeping the first arrival of each message."""
    work_dir = new_work_dir(spark, "first-arrivals")
    dedup_table = FirstArrivalTable(spark, f"{work_dir}/records")
    dedup_table.track(
        inputs.open_recorded_topics(spark, data_dir, pace).stream(),
        f"{work_dir}/checkpoint",
    )
    return dedup_table.read()


def stream_batch_metrics(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Log row counts and labelling time per trigger, and return the totals per topic."""
    models = inputs.load_served_models(spark, data_dir)
    work_dir = new_work_dir(spark, "trigger-metrics")
    metrics_table = AppendTable(spark, f"{work_dir}/metrics", monitoring.METRICS_SCHEMA)
    records = inputs.open_recorded_topics(spark, data_dir, pace).stream()
    monitoring.track_trigger_metrics(
        records, models, metrics_table, f"{work_dir}/checkpoint"
    )
    return monitoring.sum_metrics_by_topic(metrics_table.read())


def train_and_serve_stream(
    spark: SparkSession, data_dir: str, pace: ReplayRate = ReplayRate()
) -> DataFrame:
    """Train three classifiers on ground truth labels, save them, and label the stream with the reloaded models."""
    work_dir = new_work_dir(spark, "trained-labels")
    train_labelers(
        read_chat_corpus(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        f"{work_dir}/models",
    )
    models = TrainedModels(spark, f"{work_dir}/models")
    history = MessageHistory(spark, f"{work_dir}/messages")
    store_messages(
        inputs.open_recorded_topics(spark, data_dir, pace).stream(),
        models,
        history,
        f"{work_dir}/checkpoint",
    )
    return history.read().selectExpr(*POSITION_COLUMNS, *TASKS)
