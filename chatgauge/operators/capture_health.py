"""Health metrics for each run of the chat collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    when,
)

from chatgauge.frames import with_column_no_pushdown
from chatgauge.functions.json_objects import parse_object
from chatgauge.functions.times import HOUR, floor_timestamp
from chatgauge.operators.archive import find_live_chats, flatten_pages

# The collector's retry delay after a failed poll, and its polling interval when a response does not specify one.
RETRY_MILLIS = 5_000
DEFAULT_INTERVAL_MILLIS = 3_000

_PAGE_SCHEMA = "nextPageToken string, pollingIntervalMillis bigint"
_COUNT_COLUMNS = [
    "poll_count",
    "failed_polls",
    "longest_failure_run",
    "message_count",
    "repeated_messages",
]


def summarize_capture_health(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per capture: lookup outcome, failed polls, duplicate messages, longest delay and final state.

    ``max_overdue_micros`` is the longest delay of any poll past the due time set by the previous one. ``end_state`` is
    ``no_polls`` or the state of the last poll: ``failing``, ``ended`` (no next page) or ``open``.
    """
    per_message = (
        flatten_pages(pages)
        .groupBy("capture_id", "message_id")
        .agg(expr("count(*) AS copies"))
    )
    message_counts = per_message.groupBy("capture_id").agg(
        expr("sum(copies) AS message_count"),
        expr("sum(copies - 1) AS repeated_messages"),
    )
    return (
        find_live_chats(captures)
        .join(
            _merge_hourly_summaries(_aggregate_by_hour(_parse_polls(pages))),
            "capture_id",
            "left",
        )
        .join(message_counts, "capture_id", "left")
        .select(
            "capture_id", "outcome", *_COUNT_COLUMNS, "max_overdue_micros", "end_state"
        )
        .fillna(dict.fromkeys(_COUNT_COLUMNS, 0) | {"end_state": "no_polls"})
    )


def _parse_polls(pages: DataFrame) -> DataFrame:
    """Return distinct polls with their ``state``, fetch time ``at`` and next ``due`` time, in epoch microseconds."""
    page = when(expr("http_status = 200"), parse_object("body", _PAGE_SCHEMA))
    wait_ms = f"if(page IS NULL, {RETRY_MILLIS}, coalesce(page.pollingIntervalMillis, {DEFAULT_INTERVAL_MILLIS}))"
    return (
        with_column_no_pushdown(pages, "page", page)
        .withColumn("hour_start", floor_timestamp("fetched_at", HOUR))
        .selectExpr(
            "capture_id",
            "page_id",
            "hour_start",
            "unix_micros(fetched_at) AS at",
            f"try_add(unix_micros(fetched_at), try_multiply({wait_ms}, 1000L)) AS due",
            "CASE WHEN page IS NULL THEN 'failing' WHEN page.nextPageToken != '' THEN 'open' ELSE 'ended' END AS state",
        )
        .distinct()
    )


def _aggregate_by_hour(polls: DataFrame) -> DataFrame:
    """Pre-aggregate polls by capture and hour, so that no single task has to sort an entire long capture."""
    poll_window = Window.partitionBy("capture_id", "hour_start").orderBy(
        "at", "page_id"
    )
    return (
        polls.withColumn("place", row_number().over(poll_window))
        .withColumn("overdue", col("at") - lag("due").over(poll_window))
        .withColumn(
            "last_good",
            expr("max(if(state = 'failing', NULL, place))").over(poll_window),
        )
        .groupBy("capture_id", "hour_start")
        .agg(
            expr("count(*) AS polls"),
            expr("count_if(state = 'failing') AS failed"),
            expr("max(place - last_good) AS longest_run"),
            expr("count_if(last_good IS NULL) AS leading_run"),
            expr("max(last_good) AS last_good"),
            expr("max(overdue) AS overdue"),
            expr("min(at) AS at"),
            expr("max_by(due, place) AS due"),
            expr("max_by(state, place) AS state"),
        )
    )


def _merge_hourly_summaries(hourly: DataFrame) -> DataFrame:
    """Merge each capture's hourly summaries, accounting for failure runs and delays that cross hour boundaries."""
    capture_window = Window.partitionBy("capture_id").orderBy("hour_start")
    preceding_hours = capture_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        hourly.withColumn(
            "before", coalesce(F.sum("polls").over(preceding_hours), lit(0))
        )
        .withColumn(
            "good_before",
            coalesce(expr("max(before + last_good)").over(preceding_hours), lit(0)),
        )
        .withColumn(
            "overdue", greatest("overdue", col("at") - lag("due").over(capture_window))
        )
        .groupBy("capture_id")
        .agg(
            expr("sum(polls) AS poll_count"),
            expr("sum(failed) AS failed_polls"),
            expr(
                "max(greatest(longest_run, before - good_before + leading_run)) AS longest_failure_run"
            ),
            expr("max(overdue) AS max_overdue_micros"),
            expr("max_by(state, hour_start) AS end_state"),
        )
    )
