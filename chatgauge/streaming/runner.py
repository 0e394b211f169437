"""Run streaming queries with checkpointing, trigger scheduling, restarts and graceful shutdown."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from chatgauge.stores.tables import CommitId

logger = logging.getLogger(__name__)

TriggerHandler = Callable[[DataFrame, CommitId], None]


@dataclass(frozen=True)
class TriggerSchedule:
    """Trigger every ``interval_seconds`` until ``stop`` is set, or use ``availableNow`` if no interval is given.

    A failed query restarts from its checkpoint and retries the failed micro-batch, up to ``restarts`` consecutive
    times with a delay of ``pause_seconds`` before each retry. If ``max_triggers`` is set, the run stops after that
    many completed micro-batches and the next run resumes from there.
    """

    interval_seconds: int | None = None
    restarts: int = 0
    pause_seconds: float = 5.0
    stop: threading.Event = field(default_factory=threading.Event)
    max_triggers: int | None = None

    @property
    def trigger(self) -> dict[str, object]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_seconds} seconds"}


DRAIN = TriggerSchedule()


def skip_empty_batches(handler: TriggerHandler) -> TriggerHandler:
    """Wrap ``handler`` to skip empty micro-batches. Not for stateful operator output, which must be fully consumed."""

    def handle_if_non_empty(batch_df: DataFrame, commit_id: CommitId) -> None:
        if not batch_df.isEmpty():
            handler(batch_df, commit_id)

    return handle_if_non_empty


def run_stream(
    stream_df: DataFrame,
    handler: TriggerHandler,
    checkpoint: str,
    schedule: TriggerSchedule = DRAIN,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` for each micro-batch and block until the query stops.

    Commit ids include the query id, which is stored in the checkpoint. A retried micro-batch therefore has the
    same commit id, while a query with a new checkpoint is never mistaken for a retry.
    """
    failures, latest_batch_id, completed_batches, limit_reached = 0, -1, 0, False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal failures, latest_batch_id, completed_batches, limit_reached
        if completed_batches == schedule.max_triggers:
            # Spark has no API to stop between triggers. An aborted batch stays planned in the checkpoint.
            limit_reached = True
            raise InterruptedError(f"the run ends as planned before trigger {batch_id}")
        if batch_id > latest_batch_id:
            failures, latest_batch_id = 0, batch_id
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, CommitId(query_id, batch_id))
        completed_batches += 1

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**schedule.trigger)
    )
    while not schedule.stop.is_set():
        query = writer.start(checkpointLocation=checkpoint)
        try:
            while query.isActive and not schedule.stop.is_set():
                query.awaitTermination(timeout=1)
            if error := query.exception():
                raise error
            return
        except StreamingQueryException:
            if limit_reached:
                return
            failures += 1
            if failures > schedule.restarts:
                raise
            logger.warning(
                "the stream failed and starts again from %s", checkpoint, exc_info=True
            )
        finally:
            query.stop()
        schedule.stop.wait(schedule.pause_seconds)
