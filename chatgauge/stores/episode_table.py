"""A table with one row per alert episode, updated incrementally while minute windows are still receiving messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chatgauge.functions.times import DAY, floor_timestamp
from chatgauge.operators.episodes import EPISODE_SCHEMA, merge_episodes
from chatgauge.stores.tables import CommitId, MergeTable


class EpisodeTable:
    """Alert episodes, partitioned by end date.

    Per-minute counts only increase, so an episode can be extended, escalated or merged, but never shrinks or splits.
    A commit rewrites only the partitions containing new episodes or existing episodes they may merge with.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, EPISODE_SCHEMA, "episode_end", DAY)

    def read(self) -> DataFrame:
        """Read the current episodes, including ongoing ones."""
        return self._table.read()

    def absorb(self, episodes: DataFrame, commit: CommitId) -> None:
        """Merge new episodes with overlapping or adjacent existing episodes."""
        start_periods = self._table.periods_of(
            episodes.selectExpr("episode_start AS episode_end")
        )
        if not start_periods:
            return
        candidates = self._table.read(
            [period for period in self._table.periods() if period >= start_periods[0]]
        )
        start_day = floor_timestamp("episode_start", DAY)
        daily_groups = episodes.groupBy(
            expr("video_id AS video"), expr("alert AS kind"), start_day
        )
        bounds = daily_groups.agg(
            expr("min(episode_start) AS earliest"), expr("max(episode_end) AS latest")
        )
        overlaps = expr(
            "video_id <=> video AND alert = kind AND episode_start <= latest AND earliest <= episode_end"
        )
        periods = self._table.periods_of(
            candidates.join(bounds, overlaps, "semi").unionByName(episodes)
        )
        self._table.replace(
            periods,
            merge_episodes(self._table.read(periods).unionByName(episodes)),
            commit,
        )
