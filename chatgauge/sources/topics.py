"""Kafka-backed and file-backed message topics. Both stream records with the ``chat_wire`` schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from chatgauge.sources.tables import SCHEMAS

DEFAULT_TOPIC = "live_chat"
FILES_PER_TRIGGER = 16

# The file source skips files older than this relative to the newest file seen. Set high so no recording is skipped.
_MAX_FILE_AGE = "36500d"


class Topics(Protocol):
    """Interface for publishing records to topics and reading them as a stream."""

    def publish(self, records: DataFrame) -> None:
        """Send each row's ``record_key`` and ``record_value`` to its ``topic``."""

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics (all by default) from the earliest record, with a per-trigger rate limit."""


@dataclass(frozen=True)
class FileTopics:
    """Topics backed by a Parquet directory, for replays and for running without a broker."""

    spark: SparkSession
    path: str
    files_per_trigger: int = FILES_PER_TRIGGER
    partitions: int = 8

    def publish(self, records: DataFrame) -> None:
        """Write records to a new directory, partitioned by topic to allow partition pruning.

        As on a broker, the key determines the partition, and offsets increase with time within each partition. The
        sort uses range partitioning, which spreads a high-traffic video across tasks but scans the input twice. The
        arrival time is set to the message's ``ts``, so the live job sees a replayed chat with its original timing.
        """
        partitioned_df = records.selectExpr(
            "topic",
            f"pmod(hash(coalesce(record_key, record_value)), {self.partitions:d}) AS partition_no",
            "coalesce(ts, current_timestamp()) AS arrived_at",
            "record_key",
            "record_value",
        )
        sorted_df = partitioned_df.orderBy(
            "topic", "partition_no", "arrived_at", "record_value"
        )
        with_offsets_df = sorted_df.withColumn(
            "record_offset", monotonically_increasing_id()
        )
        with_offsets_df.write.partitionBy("topic").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all records as a batch DataFrame."""
        schema = StructType.fromDDL(SCHEMAS["chat_wire"])
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def count_files(self) -> int:
        """Return the number of data files."""
        return len(self.read().inputFiles())

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream files oldest first, picking up new files as they appear."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_trigger, maxFileAge=_MAX_FILE_AGE
        )
        records = reader.schema(SCHEMAS["chat_wire"]).parquet(self.path)
        return (
            records
            if topics is None
            else records.filter(col("topic").isin(list(topics)))
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    records_per_trigger: int = 1_000_000

    def publish(self, records: DataFrame) -> None:
        """Publish records in compressed batches, requiring acknowledgement from all in-sync replicas."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "kafka.batch.size": 32_768,
            "kafka.linger.ms": 500,
        }
        kafka_df = records.selectExpr(
            "topic", "record_key AS key", "record_value AS value"
        )
        kafka_df.write.save(format="kafka", mode="append", **options)

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream records from Kafka. Offsets the broker no longer retains are skipped instead of failing the job."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "failOnDataLoss": False,
            "maxOffsetsPerTrigger": self.records_per_trigger,
            **(
                {"subscribePattern": "[^_].*"}
                if topics is None
                else {"subscribe": ",".join(topics)}
            ),
        }
        return self.spark.readStream.load(format="kafka", **options).selectExpr(
            "topic",
            "partition AS partition_no",
            "offset AS record_offset",
            "timestamp AS arrived_at",
            "key AS record_key",
            "value AS record_value",
        )
