"""Parquet tables with exactly-once writes, even when a micro-batch or load is retried.

Plain Parquet supports neither idempotent appends nor upserts. Both table types stage data in a new directory and
publish it with a single rename, so they have the same requirements as a streaming checkpoint: a file system with
atomic renames and a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatgauge.frames import collect_bounded, create_empty_df
from chatgauge.functions.times import HOUR
from chatgauge.sources.storage import Folder

MAX_PERIODS = 1_000_000
# Each task writes one file per period. Above this many periods, rows are rebalanced by period before writing.
_MAX_FILES_PER_TASK = 4
# Period assigned to rows with a null timestamp, and to all rows of a table with no time column.
_NULL_TIME_SENTINEL = -(1 << 62)


@dataclass(frozen=True)
class CommitId:
    """Identifies a write by streaming query and micro-batch ID, or by name alone for a one-off load."""

    writer: str
    number: int = 0

    @property
    def folder_name(self) -> str:
        """Name of this commit's data directory."""
        return f"commit={self.writer}-{self.number:010d}"


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but not yet published.

    Reading them back lets a job derive its other outputs without caching or recomputation.
    """

    read: Callable[[], DataFrame]
    publish: Callable[[], None]


class Appender(Protocol):
    """Interface for sinks that support appending rows."""

    def append(self, df: DataFrame, commit: CommitId) -> None:
        """Append the rows of one commit."""


class AppendTable:
    """An append-only table with one subdirectory per commit, compatible with any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)

    def has(self, commit: CommitId) -> bool:
        """Return whether this commit has already been applied."""
        return self._folder.holds(commit.folder_name)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not self._folder.exists():
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder.path)
            .drop("commit")
        )

    def append(self, df: DataFrame, commit: CommitId) -> None:
        """Append the rows, unless this commit has already been applied."""
        if not self.has(commit):
            staging_dir = self._folder.draft_name()
            df.selectExpr(*self._schema.names).write.parquet(
                f"{self._folder.path}/{staging_dir}"
            )
            self._folder.publish(staging_dir, commit.folder_name)


@dataclass(frozen=True)
class _TableVersion:
    """A :class:`MergeTable` manifest: each writer's last commit, each period's directory, and the delta directories."""

    period_seconds: int
    meaning: str
    number: int = 0
    commits: dict[str, int] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    additions: list[str] = field(default_factory=list)

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"


class MergeTable:
    """A mutable table partitioned into time periods, where each commit rewrites only the affected periods.

    The cost of a commit therefore scales with the time range it covers, not the age of the table.
    ``period_seconds`` only applies to a new table. ``grain`` describes what a row represents, and writers with a
    different grain are rejected. Superseded files are kept for ``retained`` commits so that in-flight reads can
    finish, and are then deleted by the instance that wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str | None = None,
        period_seconds: int = HOUR,
        grain: str = "",
        retained: int = 150,
    ):
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._schema = StructType.fromDDL(schema)
        self._time_column = time_column or "NULL"
        self._blank = _TableVersion(period_seconds, grain)
        self._retained = max(retained, 1)
        self._own_versions: deque[_TableVersion] = deque()
        self._own_folders: dict[str, int] = {}

    def has(self, commit: CommitId) -> bool:
        """Return whether this commit has already been applied. Raise ``ValueError`` on a grain mismatch."""
        current = self._current()
        if current.meaning != self._blank.meaning:
            raise ValueError(
                f"the table holds {current.meaning}, not {self._blank.meaning}"
            )
        return current.commits.get(commit.writer, -1) >= commit.number

    def meaning(self) -> str:
        """Return the grain of the stored rows, regardless of the grain passed to the constructor."""
        return self._current().meaning

    def has_additions(self) -> bool:
        """Return whether any commit was stored as delta files outside the period partitions."""
        return bool(self._current().additions)

    def periods(self) -> list[int]:
        """Return the sorted indices of the non-empty periods, counted from the epoch."""
        return sorted(int(period) for period in self._current().folders)

    def periods_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct period indices of the rows in ``df``. Only the time column is read."""
        periods_df = df.selectExpr(self._period(self._current())).distinct()
        return sorted(
            row["period"]
            for row in collect_bounded(periods_df, MAX_PERIODS, "periods in one commit")
        )

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read all current rows, or only the given periods. Later commits do not affect the returned DataFrame."""
        current = self._current()
        if periods is None:
            return self._scan(current.folders, current.additions)
        return self._scan(
            {
                period: current.folders[period]
                for period in current.folders.keys() & map(str, periods)
            }
        )

    def replace(
        self, periods: Collection[int], df: DataFrame, commit: CommitId
    ) -> None:
        """Overwrite ``periods`` with ``df``, unless this commit has already been applied."""
        if not self.has(commit):
            self.draft(periods, df, commit).publish()

    def draft(
        self, periods: Collection[int], df: DataFrame, commit: CommitId
    ) -> StagedWrite:
        """Stage a :meth:`replace` for a new commit."""
        version, folder = self._begin(commit)
        output_df = df.selectExpr(*self._schema.names, self._period(version))
        if len(periods) > _MAX_FILES_PER_TASK:
            output_df = output_df.hint("rebalance", "period")
        output_df.write.partitionBy("period").parquet(f"{self._data.path}/{folder}")

        partition_names = Folder(self._spark, f"{self._data.path}/{folder}").names()
        written = {name.removeprefix("period="): folder for name in partition_names}
        unchanged = {
            period: version.folders[period]
            for period in version.folders.keys() - map(str, periods)
        }
        if unchanged.keys() & written.keys():
            raise ValueError(
                "some rows fall in stored periods that are not being replaced"
            )
        staged_version = replace(version, folders=unchanged | written)
        return StagedWrite(
            lambda: self._scan(written), lambda: self._publish(staged_version, folder)
        )

    def draft_addition(self, df: DataFrame, commit: CommitId) -> StagedWrite:
        """Stage a new commit as delta files outside the periods. It rewrites nothing and is never replaced."""
        version, folder = self._begin(commit)
        df.selectExpr(*self._schema.names).write.parquet(f"{self._data.path}/{folder}")
        staged_version = replace(version, additions=[*version.additions, folder])
        return StagedWrite(
            lambda: self._scan({}, [folder]),
            lambda: self._publish(staged_version, folder),
        )

    def _begin(self, commit: CommitId) -> tuple[_TableVersion, str]:
        """Return the next version, which does not yet include the commit's data, and a new directory name for it."""
        if self.has(commit):
            raise ValueError(f"{commit} is already part of the table")
        current = self._current()
        version = replace(
            current,
            number=current.number + 1,
            commits=current.commits | {commit.writer: commit.number},
        )
        return version, f"{version.number:012d}-{uuid.uuid4().hex}"

    def _current(self) -> _TableVersion:
        if self._own_versions:
            return self._own_versions[-1]
        names = self._versions.names()
        return (
            _TableVersion(**json.loads(self._versions.read(names[-1])))
            if names
            else self._blank
        )

    def _period(self, version: _TableVersion) -> str:
        return f"coalesce(floor(unix_seconds({self._time_column}) / {version.period_seconds}), {_NULL_TIME_SENTINEL}) AS period"

    def _scan(
        self, folders: dict[str, str], delta_folders: Collection[str] = ()
    ) -> DataFrame:
        paths = sorted(
            [
                *(f"{folder}/period={period}" for period, folder in folders.items()),
                *delta_folders,
            ]
        )
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._data.path}/{path}" for path in paths)
        )

    def _publish(self, version: _TableVersion, folder: str) -> None:
        self._versions.create(version.file_name, json.dumps(asdict(version)).encode())
        self._own_versions.append(version)
        self._own_folders[folder] = version.number
        if len(self._own_versions) > self._retained:
            self._versions.discard(self._own_versions.popleft().file_name)
            oldest = self._own_versions[0]
            cleanup_candidates = {
                name
                for name, number in self._own_folders.items()
                if number < oldest.number
            }
            for superseded in cleanup_candidates - {
                *oldest.folders.values(),
                *oldest.additions,
            }:
                self._data.discard(superseded)
                del self._own_folders[superseded]
