"""Trend reports and maintenance operations for the stored message history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnotnull, lit, unix_date

from chatgauge.frames import join_null_safe
from chatgauge.functions.labels import FALLBACK_LABELS, TASKS, normalize_label
from chatgauge.functions.times import MINUTE, floor_timestamp, utc_date
from chatgauge.models.labeler import Labeler
from chatgauge.operators.alerts import Thresholds
from chatgauge.operators.signals import (
    READING_COLUMNS,
    SIGNALS,
    flag_messages,
    message_count_aggs,
    sum_count_aggs,
    count_by_window,
    with_signals,
)
from chatgauge.operators.wire import MESSAGE_COLUMNS

HISTORY_COLUMNS = (*MESSAGE_COLUMNS, *TASKS)


def rollup_by_day_and_video(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per ``chat_day`` and video, per day, and overall. ``grain`` distinguishes subtotals from null ids."""
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'video_day' WHEN 1 THEN 'day' ELSE 'all' END AS grain"
    )
    return (
        df.rollup("chat_day", "video_id")
        .agg(grain, *aggregates)
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def signal_rollup(history: DataFrame) -> DataFrame:
    """Compute the six signals at three grains. Rates are per active minute, one in which the group had messages."""
    minutes = count_by_window(history).withColumn("chat_day", utc_date("window_start"))
    counts = rollup_by_day_and_video(
        minutes,
        expr("count(DISTINCT window_start) AS active_minutes"),
        *sum_count_aggs(),
    )
    return with_signals(counts, "active_minutes").selectExpr(
        "grain", "chat_day", "video_id", "active_minutes", *READING_COLUMNS
    )


def video_summary(
    history: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Summarize each video's time range, distinct chatters, peak load and alerting minutes per signal."""
    timestamped = history.filter("ts IS NOT NULL")
    minutes = (
        flag_messages(timestamped)
        .groupBy("video_id", floor_timestamp("ts", MINUTE).alias("window_start"))
        .agg(
            *message_count_aggs(),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )
    alert_minutes = {
        f"s{number}_alert_minutes": count_if(thresholds.exceeded(signal))
        for number, signal in enumerate(SIGNALS, start=1)
    }
    activity = (
        with_signals(minutes)
        .groupBy("video_id")
        .agg(
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
            expr("sum(total_messages) AS total_messages"),
            expr("count(*) AS active_minutes"),
            expr("max(s1_chat_load) AS peak_chat_load"),
            expr(
                "min_by(window_start, struct(-s1_chat_load, window_start)) AS peak_start"
            ),
            *(count.alias(name) for name, count in alert_minutes.items()),
        )
    )
    chatter_counts = timestamped.groupBy("video_id").agg(
        expr("count(DISTINCT author) AS chatters")
    )
    return join_null_safe(activity, chatter_counts, ["video_id"]).selectExpr(
        "video_id",
        "first_ts",
        "last_ts",
        "total_messages",
        "chatters",
        "active_minutes",
        "peak_chat_load",
        "peak_start",
        *alert_minutes,
    )


def label_trend(history: DataFrame) -> DataFrame:
    """Compute each label's daily share within its task, along with its share on the previous calendar day.

    The previous share is 0 if the label did not occur that day, and null if that day has no labels for the task.
    """
    combinations = (
        history.filter("ts IS NOT NULL")
        .groupBy(utc_date("ts").alias("chat_day"), *TASKS)
        .count()
    )
    counts = (
        combinations.unpivot(["chat_day", "count"], list(TASKS), "task", "label")
        .filter("label IS NOT NULL")
        .groupBy("chat_day", "task", normalize_label("label").alias("label"))
        .agg(expr("sum(count) AS message_count"))
    )

    def sum_previous_day(column: str, *keys: str) -> Column:
        previous_day_window = (
            Window.partitionBy(*keys)
            .orderBy(unix_date("chat_day"))
            .rangeBetween(-1, -1)
        )
        return F.sum(column).over(previous_day_window)

    totals = counts.groupBy("chat_day", "task").agg(expr("sum(message_count) AS total"))
    return (
        counts.withColumn(
            "count_before", sum_previous_day("message_count", "task", "label")
        )
        .join(
            totals.withColumn("total_before", sum_previous_day("total", "task")),
            ["chat_day", "task"],
        )
        .selectExpr(
            "chat_day",
            "task",
            "label",
            "message_count",
            "message_count / total AS share",
            "coalesce(count_before, 0) / total_before AS previous_share",
        )
    )


def drop_replayed(history: DataFrame) -> DataFrame:
    """Deduplicate by video and message id, keeping the earliest row and adding the row count as ``copies``.

    Rows with a null id are duplicates only if all columns match. Ties are broken by the other columns, nulls
    last, so the result does not depend on row order.
    """
    content_columns = ("ts", "author", "message", "platform", *TASKS)
    nulls_last_key = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in content_columns
    )
    return (
        history.groupBy(
            "video_id",
            "id",
            expr(f"if(id IS NULL, struct({', '.join(content_columns)}), NULL)"),
        )
        .agg(
            expr(f"min(struct({nulls_last_key})) AS earliest"),
            expr("count(*) AS copies"),
        )
        .selectExpr("video_id", "id", "earliest.*", "copies")
        .selectExpr(*HISTORY_COLUMNS, "copies")
    )


def needs_relabelling() -> Column:
    """Return a predicate for messages that have text and either a missing label or a failed batch's fallback labels."""
    missing_label = expr(" OR ".join(f"{task} IS NULL" for task in TASKS))
    return isnotnull("message") & (
        missing_label | (normalize_label("toxicity") == FALLBACK_LABELS["toxicity"])
    )


def relabel(history: DataFrame, labeler: Labeler) -> DataFrame:
    """Relabel the rows that need it and set their ``relabelled`` flag. All other rows skip inference."""
    relabelled = labeler.label(history.filter(needs_relabelling())).withColumn(
        "relabelled", lit(True)
    )
    return history.filter(~needs_relabelling()).union(
        relabelled.selectExpr(*history.columns)
    )
