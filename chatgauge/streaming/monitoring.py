"""Offset tracking and labelling metrics for streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chatgauge.frames import cached
from chatgauge.models.labeler import Labeler
from chatgauge.operators.signals import flag_messages
from chatgauge.operators.wire import OFFSETS_SCHEMA, update_offset_stats, decode_records
from chatgauge.stores.signal_table import WindowExtent
from chatgauge.stores.tables import Appender, CommitId, MergeTable
from chatgauge.streaming.runner import DRAIN, TriggerSchedule, run_stream

logger = logging.getLogger(__name__)

METRICS_SCHEMA = (
    "trigger_id bigint, elapsed_seconds double, topic string, record_count bigint, malformed bigint, "
    "toxic_messages bigint"
)


def get_offset_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table maintained by :func:`track_offsets`."""
    return MergeTable(spark, path, OFFSETS_SCHEMA)


def track_offsets(
    records: DataFrame,
    offset_table: MergeTable,
    checkpoint: str,
    schedule: TriggerSchedule = DRAIN,
) -> None:
    """Maintain running offset statistics for each topic partition."""

    def process_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        offset_table.replace(
            offset_table.periods(),
            update_offset_stats(offset_table.read(), batch_df),
            commit_id,
        )

    run_stream(records, process_batch, checkpoint, schedule)


@dataclass(frozen=True)
class LabelledMicroBatch:
    """A micro-batch's labelled ``rows``, row count (``size``) and decoding and labelling time (``seconds``)."""

    rows: DataFrame
    size: int
    seconds: float
    extent: WindowExtent | None = None

    def log_to(self, metrics: Appender, commit_id: CommitId) -> None:
        """Append per-topic counts to ``metrics``. Each row carries the elapsed time of the whole micro-batch."""
        by_topic = flag_messages(self.rows).groupBy("topic")
        counts_df = by_topic.agg(
            lit(commit_id.number).cast("long").alias("trigger_id"),
            lit(self.seconds).alias("elapsed_seconds"),
            expr("count(*) AS record_count"),
            expr("count_if(is_malformed) AS malformed"),
            expr("count_if(is_toxic) AS toxic_messages"),
        )
        metrics.append(counts_df, commit_id)
        logger.info(
            "trigger %d labelled %d records in %.2f s",
            commit_id.number,
            self.size,
            self.seconds,
        )


@contextmanager
def labelled_once(
    decoded: DataFrame,
    labeler: Labeler,
    extent_of: Callable[[DataFrame], WindowExtent] | None = None,
) -> Iterator[LabelledMicroBatch]:
    """Label a micro-batch and cache it until the context exits. The stream's rate limit bounds the cache size.

    If ``extent_of`` is given, the pass that labels and counts the rows also computes their signal table ``extent``.
    """
    with cached(labeler.label(decoded)) as labelled_df:
        start_time = time.monotonic()
        extent = extent_of(labelled_df) if extent_of else None
        row_count = extent.size if extent else labelled_df.count()
        yield LabelledMicroBatch(
            labelled_df, row_count, time.monotonic() - start_time, extent
        )


def track_trigger_metrics(
    records: DataFrame,
    labeler: Labeler,
    metrics: Appender,
    checkpoint: str,
    schedule: TriggerSchedule = DRAIN,
) -> None:
    """Write only the live job's metrics: per-topic counts and labelling time for each non-empty micro-batch."""

    def record_metrics(decoded: DataFrame, commit_id: CommitId) -> None:
        with labelled_once(decoded, labeler) as batch:
            if batch.size:
                batch.log_to(metrics, commit_id)

    run_stream(
        decode_records(records).select("topic", "message", "is_malformed"),
        record_metrics,
        checkpoint,
        schedule,
    )


def sum_metrics_by_topic(metrics_df: DataFrame) -> DataFrame:
    """Sum the metrics log by topic for reconciliation against the input."""
    sum_exprs = (
        expr(f"sum({name}) AS {name}")
        for name in ("record_count", "malformed", "toxic_messages")
    )
    return metrics_df.groupBy("topic").agg(
        *sum_exprs, expr("count(*) AS trigger_count")
    )
