"""Detect toxic attacks and viral moments as episodes of consecutive alerting minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from chatgauge.frames import filter_without_pushdown, join_null_safe, top_n_per_group
from chatgauge.functions.times import (
    DAY,
    MINUTE,
    seconds_between,
    add_seconds,
    floor_timestamp,
)
from chatgauge.operators.alerts import RULES, Thresholds
from chatgauge.operators.signals import (
    ENGAGEMENT_HEAT,
    TOXIC_PRESSURE,
    Signal,
    flag_messages,
)

EPISODE_SIGNALS = (TOXIC_PRESSURE, ENGAGEMENT_HEAT)
EPISODE_SCHEMA = (
    "video_id string, alert string, episode_start timestamp, episode_end timestamp, minute_count bigint, "
    "peak_value double, peak_start timestamp"
)


def build_minute_episodes(
    minutes: DataFrame,
    thresholds: Thresholds = Thresholds(),
    signals: Sequence[Signal] = EPISODE_SIGNALS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Build a one-minute episode for each alerting minute and signal, as input to :func:`merge_episodes`."""
    alerts = [
        when(
            thresholds.exceeded(signal),
            struct(
                lit(RULES[signal.name].alerting).alias("alert"),
                expr(f"{signal.name} AS peak_value"),
            ),
        )
        for signal in signals
    ]
    return minutes.select(
        "video_id",
        inline(array_compact(array(*alerts))),
        expr("window_start AS episode_start"),
        add_seconds("window_start", MINUTE).alias("episode_end"),
        expr("1L AS minute_count"),
        expr("window_start AS peak_start"),
        *totals,
    )


def merge_episodes(
    episodes: DataFrame, totals: Sequence[str] = (), within: Column | None = None
) -> DataFrame:
    """Merge adjacent or overlapping episodes per video and alert, keeping the highest peak (the earliest on ties).

    The columns in ``totals`` are summed. If ``within`` is given, only episodes with the same value for it are merged.
    """
    keys = ["video_id", "alert", "scope"]
    episode_window = Window.partitionBy(*keys).orderBy("episode_start")
    max_previous_end = F.max("episode_end").over(
        episode_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn("scope", lit(0) if within is None else within)
        .withColumn("reached", max_previous_end)
        .withColumn(
            "run_start",
            expr("max(if(episode_start <= reached, NULL, episode_start))").over(
                episode_window
            ),
        )
        .groupBy(*keys, "run_start")
        .agg(
            expr("max(episode_end) AS episode_end"),
            expr("min(struct(-peak_value AS negated, peak_start)) AS peak"),
            *(expr(f"sum({name}) AS {name}") for name in totals),
        )
        .selectExpr(
            "video_id",
            "alert",
            "run_start AS episode_start",
            "episode_end",
            f"(unix_seconds(episode_end) - unix_seconds(run_start)) div {MINUTE} AS minute_count",
            "-peak.negated AS peak_value",
            "peak.peak_start",
            *totals,
        )
    )


def alert_episodes(
    minutes: DataFrame,
    thresholds: Thresholds = Thresholds(),
    signals: Sequence[Signal] = EPISODE_SIGNALS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run of consecutive alerting minutes, with its start, end and peak.

    A minute without messages ends a run. Runs are first detected per day, which caps each window partition at 1,440
    rows regardless of the video's traffic or duration. Only runs that start or end at midnight, at most two per day,
    are then merged across days.
    """
    minute_episodes = build_minute_episodes(minutes, thresholds, signals, totals)
    daily_episodes = merge_episodes(
        minute_episodes, totals, within=floor_timestamp("episode_start", DAY)
    )
    on_day_boundary = f"0 IN (pmod(unix_seconds(episode_start), {DAY}), pmod(unix_seconds(episode_end), {DAY}))"
    return merge_episodes(
        daily_episodes,
        totals,
        within=expr(f"if({on_day_boundary}, NULL, episode_start)"),
    )


def viral_highlights(
    minutes: DataFrame, thresholds: Thresholds = Thresholds(), per_video: int = 3
) -> DataFrame:
    """Return each video's top viral moments by peak value, with clip offsets in seconds from its first chat minute."""
    video_minutes = minutes.filter("video_id != ''")
    episodes = alert_episodes(
        video_minutes, thresholds, [ENGAGEMENT_HEAT], ["total_messages"]
    )
    top_episodes = top_n_per_group(
        episodes, ["video_id"], [desc("peak_value"), "episode_start"], per_video
    )
    chat_starts = video_minutes.groupBy("video_id").agg(
        expr("min(window_start) AS chat_start")
    )
    return top_episodes.join(chat_starts, "video_id").select(
        "video_id",
        "place",
        "episode_start",
        "peak_value",
        seconds_between("chat_start", "episode_start").alias("clip_start_seconds"),
        seconds_between("chat_start", "episode_end").alias("clip_end_seconds"),
        "total_messages",
    )


def attack_authors(
    labelled: DataFrame, thresholds: Thresholds = Thresholds(), per_attack: int = 5
) -> DataFrame:
    """Return the authors who sent the most toxic messages during each toxic attack.

    Messages are first counted per author and minute. Attacks span whole minutes, so the counts are matched to them
    with an equi-join on the minute rather than a range join per video. This also lets AQE split a partition skewed
    by a raid.
    """
    minute_keys = ["video_id", "window_start"]
    toxic_counts = (
        flag_messages(labelled)
        .filter("is_toxic AND ts IS NOT NULL")
        .groupBy("video_id", floor_timestamp("ts", MINUTE), "author")
        .agg(expr("count(*) AS toxic_messages"), expr("min(ts) AS first_ts"))
        .withColumn("window_start", floor_timestamp("first_ts", MINUTE))
    )
    toxic_pressure = toxic_counts.groupBy(*minute_keys).agg(
        expr(f"sum(toxic_messages) AS {TOXIC_PRESSURE.name}"),
        expr("sum(toxic_messages) AS episode_toxic"),
    )
    attack_minutes = (
        alert_episodes(toxic_pressure, thresholds, [TOXIC_PRESSURE], ["episode_toxic"])
        .withColumn("minute_no", expr("explode(sequence(0, minute_count - 1))"))
        .withColumn(
            "window_start",
            expr(
                f"timestamp_seconds(unix_seconds(episode_start) + minute_no * {MINUTE})"
            ),
        )
    )
    attack_keys = ["video_id", "episode_start"]
    author_counts = (
        join_null_safe(
            filter_without_pushdown(toxic_counts, "author IS NOT NULL"),
            attack_minutes,
            minute_keys,
        )
        .groupBy(*attack_keys, "episode_toxic", "author")
        .agg(
            expr("sum(toxic_messages) AS toxic_messages"),
            expr("min(first_ts) AS first_ts"),
        )
    )
    top_authors = top_n_per_group(
        author_counts, attack_keys, [desc("toxic_messages"), "author"], per_attack
    )
    return top_authors.selectExpr(
        *attack_keys, "place", "author", "toxic_messages", "first_ts", "episode_toxic"
    )
