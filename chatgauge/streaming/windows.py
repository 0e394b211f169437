"""Streaming signals and alert episodes, computed on event time so that a replay reproduces the live results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatgauge.frames import cached
from chatgauge.models.labeler import Labeler
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.episodes import build_minute_episodes
from chatgauge.operators.wire import LATE_AFTER_SECONDS, decode_records, is_on_time
from chatgauge.sources.tables import ARRIVAL_SCHEMA, MESSAGE_SCHEMA
from chatgauge.stores.episode_table import EpisodeTable
from chatgauge.stores.signal_table import SignalTable
from chatgauge.stores.tables import Appender, CommitId
from chatgauge.streaming.runner import (
    DRAIN,
    TriggerSchedule,
    run_stream,
    skip_empty_batches,
)

SLIDE_SECONDS = 5
DEAD_LETTER_SCHEMA = f"{ARRIVAL_SCHEMA}, {MESSAGE_SCHEMA}, reason string"

_DEAD_LETTER_REASON_EXPR = "CASE WHEN is_malformed THEN 'malformed' WHEN ts IS NULL THEN 'no_time' ELSE 'late' END AS reason"


def _decode_on_time_messages(
    records: DataFrame, allowed_lateness_seconds: int
) -> DataFrame:
    return (
        decode_records(records)
        .filter(is_on_time(allowed_lateness_seconds))
        .select("topic", "video_id", "ts", "message")
    )


def track_window_signals(
    records: DataFrame,
    labeler: Labeler,
    signals: SignalTable,
    checkpoint: str,
    dead_letter_sink: Appender | None = None,
    allowed_lateness_seconds: int = LATE_AFTER_SECONDS,
    schedule: TriggerSchedule = DRAIN,
) -> None:
    """Incrementally update windowed signals per topic or video from on-time records.

    If ``dead_letter_sink`` is given, all other records are written to it with a rejection reason.
    """
    on_time = is_on_time(allowed_lateness_seconds)

    def process_batch(messages: DataFrame, commit_id: CommitId) -> None:
        with cached(messages):
            if dead_letter_sink is not None:
                dead_letter_sink.append(
                    messages.filter(~on_time).selectExpr("*", _DEAD_LETTER_REASON_EXPR),
                    commit_id,
                )
                messages = messages.filter(on_time)
            signals.add(labeler.label(messages), commit_id)

    stream_df = (
        _decode_on_time_messages(records, allowed_lateness_seconds)
        if dead_letter_sink is None
        else decode_records(records)
    )
    run_stream(stream_df, skip_empty_batches(process_batch), checkpoint, schedule)


def track_alert_episodes(
    records: DataFrame,
    labeler: Labeler,
    minute_signals: SignalTable,
    episodes: EpisodeTable,
    checkpoint: str,
    thresholds: Thresholds = Thresholds(),
    allowed_lateness_seconds: int = LATE_AFTER_SECONDS,
    schedule: TriggerSchedule = DRAIN,
) -> None:
    """Maintain one row per toxic attack or viral moment. ``minute_signals`` stores signals per video and minute."""

    def process_batch(messages: DataFrame, commit_id: CommitId) -> None:
        if minute_signals.has(commit_id):
            return
        with cached(messages):
            staged_changes = minute_signals.draft(labeler.label(messages), commit_id)
        episodes.absorb(
            build_minute_episodes(staged_changes.read(), thresholds), commit_id
        )
        staged_changes.publish()

    run_stream(
        _decode_on_time_messages(records, allowed_lateness_seconds),
        skip_empty_batches(process_batch),
        checkpoint,
        schedule,
    )
