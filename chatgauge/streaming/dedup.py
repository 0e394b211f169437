"""Streaming deduplication of records repeated by publisher retries.

``dropDuplicates`` would keep whichever duplicate it reads first, and topics are not read in arrival order. Instead,
the state tracks each message's earliest arrival so far, and a record is written when it becomes the earliest. In the
rare case that it supersedes a record from a previous micro-batch, it is flagged, which keeps the table append-only.

Duplicates can arrive arbitrarily far apart, so state is never evicted. To limit its size, it holds only a key, an
arrival position and a count, with no message text and no entries for records without an id. Use the RocksDB state
store, as ``build_session`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatgauge.frames import broadcast_if_small
from chatgauge.operators.wire import decode_records
from chatgauge.sources.tables import ARRIVAL_SCHEMA, MESSAGE_SCHEMA
from chatgauge.stores.tables import AppendTable, CommitId
from chatgauge.streaming.runner import DRAIN, TriggerSchedule, run_stream

_ARRIVAL_COLUMNS = "arrived_at, topic, partition_no, record_offset"


def _union_records_with_dedup_state(records: DataFrame) -> DataFrame:
    """Union the well-formed records with the deduplication state of each message seen in the micro-batch."""
    valid_df = decode_records(records).filter("NOT is_malformed")
    by_message = valid_df.filter("id IS NOT NULL").groupBy("video_id", "id")
    state_df = by_message.agg(
        expr(f"min(struct({_ARRIVAL_COLUMNS})) AS earliest"), expr("count(*) AS copies")
    )
    record_expr = f"struct(struct({_ARRIVAL_COLUMNS}) AS arrival, author, message, ts, platform) AS record"
    return valid_df.selectExpr("video_id", "id", record_expr).unionByName(
        state_df, allowMissingColumns=True
    )


def _get_new_first_arrivals(batch_df: DataFrame) -> DataFrame:
    """Return records that are now their message's earliest arrival, flagging messages seen in a prior micro-batch."""
    return (
        batch_df.groupBy(
            "video_id",
            "id",
            expr("if(id IS NULL, record.arrival, NULL) AS stand_in_id"),
        )
        .agg(
            expr("min(record) AS record"),
            expr("min(earliest) AS earliest"),
            expr("coalesce(max(copies) > count(record), false) AS displaces"),
        )
        .filter("id IS NULL OR record.arrival = earliest")
        .selectExpr("video_id", "id", "record.arrival.*", "record.*", "displaces")
    )


class FirstArrivalTable:
    """Stores the first arrival of each message, deduplicated by ``video_id`` and ``id`` across all topics."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(
            spark, path, f"{ARRIVAL_SCHEMA}, {MESSAGE_SCHEMA}, displaces boolean"
        )

    def track(
        self, records: DataFrame, checkpoint: str, schedule: TriggerSchedule = DRAIN
    ) -> None:
        """Deduplicate a stream into the table, dropping malformed records and keeping all records without an id."""
        run_stream(
            _union_records_with_dedup_state(records),
            self._store,
            checkpoint,
            schedule,
            output_mode="update",
        )

    def _store(self, batch_df: DataFrame, commit: CommitId) -> None:
        if self._table.has(commit):
            # A retried micro-batch has nothing to write, but Spark only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.append(_get_new_first_arrivals(batch_df), commit)

    def read(self) -> DataFrame:
        """Read the deduplicated records, excluding those superseded by an earlier arrival."""
        stored_df = self._table.read()
        superseding_df = stored_df.filter("displaces").selectExpr(
            "video_id AS its_video",
            "id AS its_id",
            f"struct({_ARRIVAL_COLUMNS}) AS its_arrival",
        )
        is_superseded = expr(
            f"video_id <=> its_video AND id = its_id AND its_arrival < struct({_ARRIVAL_COLUMNS})"
        )
        return stored_df.join(
            broadcast_if_small(superseding_df), is_superseded, "left_anti"
        ).drop("displaces")
