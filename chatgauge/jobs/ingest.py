"""Publish chat messages to topics and audit topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatgauge.frames import cached
from chatgauge.functions.links import VideoSite
from chatgauge.operators.archive import extract_messages
from chatgauge.operators.wire import (
    POSITION_COLUMNS,
    decode_records,
    encode_records,
    summarize_faults,
    flag_record_faults,
)
from chatgauge.sources.storage import write_and_read
from chatgauge.sources.tables import read_repartitioned, read_table
from chatgauge.sources.topics import DEFAULT_TOPIC, Topics


def publish_archive(
    spark: SparkSession,
    archive_dir: str,
    destination: Topics,
    site: VideoSite = VideoSite(),
) -> None:
    """Publish the messages in an archive's ``captures`` and ``chat_pages``, each to its capture's topic."""
    captures = read_table(spark, archive_dir, "captures")
    pages = read_repartitioned(spark, archive_dir, "chat_pages")
    destination.publish(encode_records(extract_messages(captures, pages, site)))


def publish_history(
    history: DataFrame, destination: Topics, topic: str = DEFAULT_TOPIC
) -> None:
    """Republish stored messages without their labels, for example to score them with new models."""
    destination.publish(encode_records(history).withColumn("topic", lit(topic)))


def audit_records(records: DataFrame, output: str) -> DataFrame:
    """Write malformed records, with their position and raw bytes, to ``quarantine``, plus a per-topic ``report``."""
    with cached(
        flag_record_faults(decode_records(records, keep_bytes=True))
    ) as flagged:
        malformed = flagged.filter("malformed").selectExpr(
            *POSITION_COLUMNS, "arrived_at", "record_key", "record_value"
        )
        malformed.hint("rebalance").write.parquet(f"{output}/quarantine")
        return write_and_read(summarize_faults(flagged), f"{output}/report")
