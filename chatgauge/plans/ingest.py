"""Ingestion plans: resolve video links, publish archived polls to topics and decode the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatgauge.functions.links import VideoSite
from chatgauge.jobs.ingest import audit_records, publish_archive, publish_history
from chatgauge.operators import archive
from chatgauge.operators.capture_health import summarize_capture_health
from chatgauge.operators.chains import resolve_page_chains
from chatgauge.operators.wire import (
    MESSAGE_COLUMNS,
    POSITION_COLUMNS,
    decode_records,
    compute_lag_percentiles,
)
from chatgauge.plans.inputs import ARCHIVED_SITE
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.tables import read_repartitioned, read_table
from chatgauge.sources.topics import FileTopics


def video_id_resolve(
    spark: SparkSession, data_dir: str, site: VideoSite = ARCHIVED_SITE
) -> DataFrame:
    """Resolve each capture's input URL or bare id to a video id."""
    return archive.resolve_videos(read_table(spark, data_dir, "captures"), site).select(
        "capture_id", "video_id"
    )


def live_chat_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's active chat id, or the reason it is missing."""
    return archive.find_live_chats(read_table(spark, data_dir, "captures")).select(
        "capture_id", "chat_id", "outcome"
    )


def chat_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived poll responses to one row per chat message, skipping incomplete items."""
    return archive.flatten_pages(read_repartitioned(spark, data_dir, "chat_pages"))


def page_chain_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page's position in its capture's pagination chain to detect gaps in the archive."""
    return resolve_page_chains(read_repartitioned(spark, data_dir, "chat_pages"))


def capture_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's failed polls, stalls, duplicate messages and final state for operational monitoring."""
    return summarize_capture_health(
        read_table(spark, data_dir, "captures"),
        read_repartitioned(spark, data_dir, "chat_pages"),
    )


def _read_back(topics: FileTopics) -> DataFrame:
    """Read and decode published records, keeping the raw key and value as strings."""
    return decode_records(topics.read(), keep_bytes=True).selectExpr(
        "topic",
        "string(record_key) AS record_key",
        "string(record_value) AS record_value",
        *MESSAGE_COLUMNS,
    )


def chat_ingest_publish(
    spark: SparkSession, data_dir: str, site: VideoSite = ARCHIVED_SITE
) -> DataFrame:
    """Publish the archived chat of every live capture to its topic, and read the records back."""
    topics = FileTopics(spark, new_work_dir(spark, "published"))
    publish_archive(spark, data_dir, topics, site)
    return _read_back(topics).drop("record_value").withColumnRenamed("id", "message_id")


def chat_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the chat history as records keyed by video, and read the records back."""
    topics = FileTopics(spark, new_work_dir(spark, "published"))
    publish_history(read_repartitioned(spark, data_dir, "chat_history"), topics)
    return _read_back(topics).drop("topic")


def chat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each record into six typed message columns. Malformed records are flagged rather than dropped."""
    decoded = decode_records(read_repartitioned(spark, data_dir, "chat_wire"))
    return decoded.selectExpr(*POSITION_COLUMNS, *MESSAGE_COLUMNS, "is_malformed")


def wire_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete, late and duplicate records per topic, and quarantine the malformed ones."""
    return audit_records(
        read_repartitioned(spark, data_dir, "chat_wire"),
        new_work_dir(spark, "record-audit"),
    )


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scrape-to-arrival lag percentiles per topic against the five-second latency target."""
    return compute_lag_percentiles(
        decode_records(read_repartitioned(spark, data_dir, "chat_wire"))
    )
