"""Replay recorded topics as a stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from chatgauge.sources.storage import Folder, new_work_dir
from chatgauge.sources.topics import FILES_PER_TRIGGER, FileTopics

_MIN_FILE_BYTES = 256 << 10


@dataclass(frozen=True)
class ReplayRate:
    """Replay rate limit: at most ``files_per_trigger`` files per trigger, reduced to reach ``least_triggers``."""

    files_per_trigger: int = FILES_PER_TRIGGER
    least_triggers: int = 3

    def __post_init__(self) -> None:
        if min(self.files_per_trigger, self.least_triggers) < 1:
            raise ValueError(
                "a replay takes at least one trigger, of at least one file"
            )


def replay(
    spark: SparkSession, path: str, rate: ReplayRate = ReplayRate()
) -> FileTopics:
    """Return a topic source that streams the records at ``path``, in place where possible.

    A file stream reads whole files from a directory, so a recording with a single file, or with fewer files than
    the required triggers, is first range-partitioned by arrival time into a staging directory.
    """
    recording = FileTopics(spark, path)
    file_count = recording.count_files()
    if file_count >= max(2, rate.least_triggers):
        return FileTopics(
            spark, path, min(rate.files_per_trigger, file_count // rate.least_triggers)
        )
    max_files_by_size = Folder(spark, path).size() // (
        rate.least_triggers * _MIN_FILE_BYTES
    )
    files_per_trigger = max(
        1,
        min(
            rate.files_per_trigger,
            spark.sparkContext.defaultParallelism,
            max_files_by_size,
        ),
    )
    staging_dir = Folder(spark, new_work_dir(spark, "replay"))
    partitioned_df = recording.read().repartitionByRange(
        rate.least_triggers * files_per_trigger, "arrived_at", "record_offset"
    )
    partitioned_df.write.parquet(staging_dir.path)
    staging_dir.date_in_name_order()
    return FileTopics(spark, staging_dir.path, files_per_trigger)
