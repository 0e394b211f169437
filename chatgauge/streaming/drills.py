"""Recovery drills that run the live job on recorded data while injecting restarts or sink failures.

They demonstrate that no message or signal row is lost or duplicated on a given cluster and file system.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from chatgauge.functions.times import DAY
from chatgauge.models.labeler import Labeler
from chatgauge.sources.storage import new_work_dir
from chatgauge.sources.topics import FileTopics
from chatgauge.stores.signal_table import WindowExtent, SignalTable
from chatgauge.stores.tables import CommitId
from chatgauge.streaming.live import LiveJob, LiveTables, run_live_job
from chatgauge.streaming.runner import TriggerSchedule


class UnavailableSnapshotStore:
    """A snapshot store stub that simulates an outage."""

    def upsert(self, *_: object) -> None:
        """Always raise ``ConnectionError``."""
        raise ConnectionError("drill: the snapshot store is down")

    add = upsert


class FlakySignalTable:
    """A :class:`SignalTable` wrapper whose first write fails."""

    def __init__(self, table: SignalTable):
        self.has = table.has
        self.seconds = table.seconds
        self.extent_of = table.extent_of
        self._table = table
        self._has_failed = False

    def add(
        self,
        labelled_df: DataFrame,
        commit: CommitId,
        extent: WindowExtent | None = None,
    ) -> None:
        """Delegate to the wrapped table, injecting a task failure during row evaluation on the first call."""
        if not self._has_failed:
            self._has_failed = True
            labelled_df = labelled_df.withColumn(
                "toxicity",
                raise_error("drill: the history write failed").cast("string"),
            )
        self._table.add(labelled_df, commit, extent)


def run_restart_drill(source: FileTopics, labeler: Labeler) -> LiveTables:
    """Run the live job three times on one checkpoint: for half the micro-batches, the rest, then with no new data."""
    work_dir = new_work_dir(source.spark, "restart-drill")
    first_run_triggers = max(1, source.count_files() // source.files_per_trigger // 2)
    for schedule in (
        TriggerSchedule(max_triggers=first_run_triggers),
        TriggerSchedule(),
        TriggerSchedule(),
    ):
        tables = run_live_job(
            source,
            labeler,
            work_dir,
            f"{work_dir}/checkpoint",
            schedule=schedule,
            period_seconds=DAY,
        )
    return tables


def run_sink_failure_drill(source: FileTopics, labeler: Labeler) -> LiveTables:
    """Run the live job with the snapshot store unavailable, and fail one signal write after its messages are stored."""
    work_dir = new_work_dir(source.spark, "sink-failure-drill")
    tables = LiveTables.under(source.spark, work_dir, period_seconds=DAY)
    faulty_tables = replace(
        tables,
        snapshots=UnavailableSnapshotStore(),
        signals=FlakySignalTable(tables.signals),
    )
    LiveJob(labeler, faulty_tables).run(
        source.stream(),
        f"{work_dir}/checkpoint",
        TriggerSchedule(restarts=1, pause_seconds=0),
    )
    return tables
