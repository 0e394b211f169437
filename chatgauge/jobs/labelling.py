"""Batch inference over recorded topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatgauge.functions.labels import TASKS
from chatgauge.functions.times import floor_timestamp
from chatgauge.models.labeler import Labeler
from chatgauge.operators.fallback import failed_batches, apply_fallback_labels
from chatgauge.operators.signals import window_signals
from chatgauge.operators.snapshots import encode_snapshots
from chatgauge.operators.wire import BATCH_SECONDS, POSITION_COLUMNS, decode_records
from chatgauge.sources.storage import materialize, write_and_read
from chatgauge.stores.snapshot_store import SnapshotTable
from chatgauge.stores.tables import CommitId

logger = logging.getLogger(__name__)

_BATCH_KEYS = ["topic", "batch_start"]


def label_with_batch_fallback(
    records: DataFrame,
    labeler: Labeler,
    output: str,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Label every record. If inference fails for a record, its entire batch gets the fallback labels.

    Inference runs once: the raw model ``labels`` are written under ``output``, along with a ``failed_batches`` report.
    """
    batched = decode_records(records).withColumn(
        "batch_start", floor_timestamp("arrived_at", batch_seconds)
    )
    predictions = labeler.label(batched).selectExpr(
        *POSITION_COLUMNS, "batch_start", *TASKS, "inference_error"
    )
    labelled = write_and_read(predictions, f"{output}/labels")
    failures = write_and_read(
        failed_batches(labelled, _BATCH_KEYS), f"{output}/failed_batches"
    )
    if failed_count := failures.count():
        logger.warning(
            "inference failed in %d batches, which are listed in %s/failed_batches",
            failed_count,
            output,
        )
    return apply_fallback_labels(labelled, failures, _BATCH_KEYS).selectExpr(
        *POSITION_COLUMNS, *TASKS, "inference_failed"
    )


def refresh_snapshots(
    store: SnapshotTable,
    records: DataFrame,
    labeler: Labeler,
    commit: CommitId,
    batch_seconds: int = BATCH_SECONDS,
) -> None:
    """Overwrite each recorded topic's snapshot with its latest batch.

    The latest batch is determined from arrival times alone, so earlier batches are not decoded or scored.
    """
    batched = records.withColumn(
        "batch_start", floor_timestamp("arrived_at", batch_seconds)
    )
    latest = materialize(
        batched.groupBy("topic").agg(expr("max(batch_start) AS batch_start")),
        "newest-batches",
    )
    labelled = labeler.label(
        decode_records(batched.join(latest, _BATCH_KEYS, "left_semi"))
    )
    store.overwrite(
        encode_snapshots(
            window_signals(labelled, ["topic"], batch_seconds, "arrived_at")
        ),
        commit,
    )
