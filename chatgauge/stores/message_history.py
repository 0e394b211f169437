"""The live job's labelled messages, stored as plain Parquet partitioned by arrival date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatgauge.frames import create_empty_df
from chatgauge.functions.times import utc_date
from chatgauge.sources.storage import Folder
from chatgauge.sources.tables import ARRIVAL_SCHEMA, LABEL_SCHEMA, MESSAGE_SCHEMA
from chatgauge.stores.tables import CommitId

_SCHEMA = f"{MESSAGE_SCHEMA}, {LABEL_SCHEMA}, {ARRIVAL_SCHEMA}, inference_error string"
_DAY_COLUMN = "arrival_day"


class MessageHistory:
    """Stores messages with their source topic, partition and offset. Reads list files only for the requested dates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(_SCHEMA)

    def append(self, df: DataFrame, commit: CommitId) -> None:
        """Append rows to their date partitions, skipping partitions that already contain this commit."""
        staging_dir = self._folder.draft_name()
        dated_df = df.select(
            *self._schema.names, utc_date("arrived_at").alias(_DAY_COLUMN)
        )
        dated_df.write.partitionBy(_DAY_COLUMN).parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        for partition in Folder(
            self._spark, f"{self._folder.path}/{staging_dir}"
        ).names():
            if not self._folder.holds(f"{partition}/{commit.folder_name}"):
                self._folder.publish(
                    f"{staging_dir}/{partition}", f"{partition}/{commit.folder_name}"
                )
        self._folder.discard(staging_dir)

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Read messages with a UTC arrival date between ``first_day`` and ``last_day``, inclusive."""
        days = [
            day
            for day in self._folder.names()
            if f"{_DAY_COLUMN}={first_day}" <= day <= f"{_DAY_COLUMN}={last_day}"
        ]
        if not days:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self._folder.path}/{day}" for day in days))

    def compact_into(self, archive: MessageHistory, day: date) -> None:
        """Idempotently compact a completed day's micro-batch directories into a few large files in ``archive``."""
        archive.append(self.read(day, day).hint("rebalance"), CommitId("compaction"))
