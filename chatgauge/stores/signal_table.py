"""A table with one current signal row per key and window."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    rank,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from chatgauge.frames import collect_bounded
from chatgauge.functions.common import nested_literal
from chatgauge.functions.times import HOUR, MINUTE, add_seconds, floor_timestamp
from chatgauge.operators.signals import (
    COUNT_COLUMNS,
    READING_COLUMNS,
    SIGNAL_COLUMNS,
    explode_sliding_windows,
    sum_count_aggs,
    to_message_counts,
    with_signals,
)
from chatgauge.stores.periods import (
    SHORTEST_PERIOD,
    RewritePlan,
    plan_rewrite,
    rewrites_long_period,
)
from chatgauge.stores.tables import MAX_PERIODS, CommitId, StagedWrite, MergeTable

# Bucket size used to summarise a commit's timestamps when planning its periods.
_TIME_RANGE_SECONDS = 10 * MINUTE


@dataclass(frozen=True)
class WindowExtent:
    """Summary of the window start times of ``size`` messages. Null timestamps count only towards ``size``.

    ``stretches`` holds short ``(first_second, last_second, row_count)`` ranges. ``slots`` is the approximate number of
    distinct window starts, or 0 if the table has no ``backlog_slots``.
    """

    size: int
    stretches: list[tuple[int, int, int]]
    slots: int


class SignalTable:
    """Stores windowed signals with their underlying counts, so arbitrarily late messages can be merged in.

    The table is the only state for the streams that write to it. They keep nothing in memory between micro-batches and
    need no watermark, which would make results depend on micro-batch boundaries.

    Windows are ``seconds`` long and based on ``time_column``. Setting ``slide_seconds`` gives sliding windows that
    start at each multiple of it. Recent rows are stored in short periods, so a live micro-batch rewrites roughly the
    same number of rows at any time of day. Older rows are compacted into periods of ``period_seconds``.

    Processing a backlog would rewrite those long periods repeatedly. To avoid that, a commit with more than roughly
    ``backlog_slots`` distinct window starts is appended as delta files instead, and :meth:`read` sums each window's
    partial counts (merge-on-read). Without ``backlog_slots``, every commit is merged into the periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        seconds: int,
        time_column: str = "ts",
        slide_seconds: int | None = None,
        period_seconds: int = HOUR,
        backlog_slots: int | None = None,
    ):
        self._keys = list(keys)
        self.seconds = seconds
        self._time_column = time_column
        self._slide_seconds = slide_seconds or seconds
        if self._slide_seconds < 1 or seconds % self._slide_seconds:
            raise ValueError(
                "a window must last a whole number of slides, each of at least a second"
            )
        if period_seconds < 1 or period_seconds % SHORTEST_PERIOD:
            raise ValueError(
                f"a period must last a multiple of {SHORTEST_PERIOD} seconds"
            )
        self._period_seconds = period_seconds
        self._backlog_slots = backlog_slots
        columns = [
            *(f"{key} string" for key in keys),
            "window_start timestamp, window_end timestamp",
            *(f"{count} bigint" for count in COUNT_COLUMNS),
            *(f"{signal} double" for signal in SIGNAL_COLUMNS),
            "changed boolean",
        ]
        grain = f"windows of {seconds} s of {time_column} every {self._slide_seconds} s per {', '.join(keys)}"
        self._table = MergeTable(
            spark, path, ", ".join(columns), "period_start", 1, f"{grain}, filed by age"
        )
        self._published = [*keys, "window_start", "window_end", *READING_COLUMNS]

    def has(self, commit: CommitId) -> bool:
        """Return whether this commit has already been applied."""
        return self._table.has(commit)

    def stored_keys(self) -> DataFrame:
        """Return the distinct keys in the table."""
        return self._table.read().select(*self._keys).distinct()

    def read(self, newest: int | None = None) -> DataFrame:
        """Read the current signal rows, optionally limited to the last ``newest`` windows per key."""
        df = self._table.read()
        if newest is not None:
            df = self._signal_rows(self._newest_totals(df, newest))
        elif self._table.has_additions():
            df = self._signal_rows(
                df.groupBy(*self._keys, "window_start").agg(*sum_count_aggs())
            )
        return df.selectExpr(*self._published)

    def extent_of(self, messages: DataFrame) -> WindowExtent:
        """Compute the message count and window ranges in one pass over the timestamps, without reading the table."""
        windowed_df = self._slotted(messages)
        if self._slide_seconds < self.seconds:
            windowed_df = explode_sliding_windows(
                windowed_df, self.seconds, self._slide_seconds
            )
        start_seconds = unix_seconds("window_start")
        distinct_starts = (
            lit(0)
            if self._backlog_slots is None
            else approx_count_distinct(start_seconds)
        )
        time_ranges = windowed_df.groupBy(
            floor_timestamp("window_start", _TIME_RANGE_SECONDS).alias("stretch")
        ).agg(
            F.min(start_seconds).alias("first"),
            F.max(start_seconds).alias("last"),
            F.count("*").alias("size"),
            distinct_starts.alias("slots"),
        )
        rows = collect_bounded(
            time_ranges.drop("stretch"), MAX_PERIODS, "stretches in one commit"
        )
        return WindowExtent(
            size=sum(row["size"] for row in rows)
            // (self.seconds // self._slide_seconds),
            stretches=[
                (row["first"], row["last"], row["size"])
                for row in rows
                if row["first"] is not None
            ],
            slots=sum(row["slots"] for row in rows),
        )

    def add(
        self,
        labelled_df: DataFrame,
        commit: CommitId,
        extent: WindowExtent | None = None,
    ) -> None:
        """Aggregate labelled messages into their windows, unless this commit has already been applied."""
        if not self.has(commit):
            self.draft(labelled_df, commit, extent).publish()

    def draft(
        self,
        labelled_df: DataFrame,
        commit: CommitId,
        extent: WindowExtent | None = None,
    ) -> StagedWrite:
        """Stage an :meth:`add` for a new commit. Reading the staged write returns only the changed rows.

        With ``backlog_slots`` set, those rows may be partial aggregates of their windows. The messages are scanned
        twice, first for timestamps only, unless the caller passes the result of :meth:`extent_of`.
        """
        valid_df = labelled_df.filter(f"{self._time_column} IS NOT NULL")
        group_keys = [*self._keys, "window_start"]
        counts = to_message_counts(self._slotted(valid_df), group_keys)
        if self._slide_seconds < self.seconds:
            # Pre-aggregate per slide so that only the counts are exploded into the overlapping windows.
            slide_counts = counts.groupBy(*group_keys).agg(*sum_count_aggs())
            counts = explode_sliding_windows(
                slide_counts, self.seconds, self._slide_seconds
            )

        extent = extent or self.extent_of(valid_df)
        existing_periods = self._table.periods()
        plan = plan_rewrite(existing_periods, extent.stretches, self._period_seconds)
        is_backlog = (
            self._backlog_slots is not None and extent.slots > self._backlog_slots
        )
        if is_backlog and rewrites_long_period(existing_periods, plan):
            batch_totals = counts.groupBy(*group_keys).agg(
                *sum_count_aggs(), expr("true AS changed")
            )
            staged = self._table.draft_addition(self._signal_rows(batch_totals), commit)
        else:
            staged = self._draft_merge(counts, plan, commit)
        return StagedWrite(
            lambda: staged.read().filter("changed").selectExpr(*self._published),
            staged.publish,
        )

    def _slotted(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "window_start", floor_timestamp(self._time_column, self._slide_seconds)
        )

    def _draft_merge(
        self, counts: DataFrame, plan: RewritePlan, commit: CommitId
    ) -> StagedWrite:
        group_keys = [*self._keys, "window_start"]
        candidate_starts = F.filter(
            nested_literal(plan.starts, "array<bigint>"),
            lambda start: start <= col("second"),
        )
        totals = (
            self._table.read(plan.replaced)
            .selectExpr(*group_keys, *COUNT_COLUMNS, "false AS changed")
            .union(counts.selectExpr("*", "true AS changed"))
            .groupBy(*group_keys)
            .agg(*sum_count_aggs(), expr("bool_or(changed) AS changed"))
            .withColumn("second", unix_seconds("window_start"))
            .withColumn("period_start", timestamp_seconds(array_max(candidate_starts)))
        )
        periods = {*plan.replaced, *plan.starts}
        return self._table.draft(periods, self._signal_rows(totals), commit)

    def _newest_totals(self, partial_counts: DataFrame, num_windows: int) -> DataFrame:
        """Return the total counts for the latest ``num_windows`` windows per key.

        Each task drops its older windows before the shuffle. The remaining partial counts are summed using the same
        ordering as the ranking, which avoids an extra shuffle or sort.
        """
        latest_first = Window.partitionBy(*self._keys).orderBy(desc("window_start"))
        same_window = latest_first.rangeBetween(Window.currentRow, Window.currentRow)
        latest_df = partial_counts.withColumn(
            "age", dense_rank().over(latest_first)
        ).filter(f"age <= {num_windows:d}")
        totals = {count: F.sum(count).over(same_window) for count in COUNT_COLUMNS}
        is_first_part = row_number().over(latest_first) == rank().over(latest_first)
        return latest_df.withColumns({**totals, "is_first_part": is_first_part}).filter(
            "is_first_part"
        )

    def _signal_rows(self, totals: DataFrame) -> DataFrame:
        """Add ``window_end`` and signals. The window duration comes from table metadata, as readers may not know it."""
        window_seconds = int(re.match(r"windows of (\d+) s", self._table.meaning())[1])
        windowed_df = totals.withColumn(
            "window_end", add_seconds("window_start", window_seconds)
        )
        return with_signals(windowed_df, Fraction(window_seconds, MINUTE))
