"""Snapshot serialisation and dashboard views. A snapshot is a topic's latest signals as JSON under one cache key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, lit, struct, to_json, when

from chatgauge.frames import top_n_per_group, with_column_no_pushdown
from chatgauge.functions.formats import rate_text, share_text
from chatgauge.functions.json_objects import parse_object
from chatgauge.functions.times import DAY, format_utc_time
from chatgauge.operators.alerts import Thresholds, evaluate_alerts
from chatgauge.operators.signals import SIGNALS, get_latest_per_key
from chatgauge.operators.wire import LATENCY_GOAL_SECONDS

KEY_PREFIX = "live_signals_"
CHART_POINTS = 60

_CLOCK_PATTERN = r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_PAYLOAD_SCHEMA = ", ".join(
    [
        "timestamp string",
        "total_messages bigint",
        *(f"{s.json_field} double" for s in SIGNALS),
    ]
)


def snapshot_payload(time_of_day: Column) -> Column:
    """Build the JSON payload from ``time_of_day``, ``total_messages`` and the six signal columns."""
    signals = (expr(f"{signal.name} AS {signal.json_field}") for signal in SIGNALS)
    return to_json(struct(time_of_day.alias("timestamp"), "total_messages", *signals))


def encode_snapshots(batches: DataFrame) -> DataFrame:
    """Encode the latest batch of each topic as ``cache_key``, ``batch_start`` and ``payload``."""
    return get_latest_per_key(batches, ["topic"]).select(
        concat(lit(KEY_PREFIX), "topic").alias("cache_key"),
        expr("window_start AS batch_start"),
        snapshot_payload(format_utc_time("window_start")).alias("payload"),
    )


def decode_snapshots(entries: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed fields: ``clock``, ``total_messages`` and the six signals.

    Missing or mistyped numeric fields default to zero. Rows with an unparseable payload are dropped.
    """
    return (
        with_column_no_pushdown(
            entries, "payload", parse_object("payload", _PAYLOAD_SCHEMA)
        )
        .filter("payload IS NOT NULL")
        .selectExpr(
            "* EXCEPT (payload)",
            "payload.timestamp AS clock",
            "coalesce(payload.total_messages, 0L) AS total_messages",
            *(
                f"coalesce(payload.{signal.json_field}, 0D) AS {signal.name}"
                for signal in SIGNALS
            ),
        )
    )


def get_latest_polls(readings: DataFrame) -> DataFrame:
    """Return the latest decoded poll for each cache key."""
    return get_latest_per_key(readings, ["cache_key"], ["polled_at", "poll_id"])


def format_readings(readings: DataFrame, time_column: str) -> DataFrame:
    """Add formatted report columns: a UTC ``clock``, ``total_text``, and ``s1_text`` to ``s6_text``."""
    text_columns = {
        f"s{number}_text": (share_text if signal.is_share else rate_text)(signal.name)
        for number, signal in enumerate(SIGNALS, start=1)
    }
    total_text = expr("concat('Total: ', total_messages)")
    return readings.withColumns(
        {
            "clock": format_utc_time(time_column),
            "total_text": total_text,
            **text_columns,
        }
    )


def build_dashboard_tiles(
    readings: DataFrame, time_column: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build six tiles per decoded snapshot, each with a signal value, display text and alert status."""
    tiles = evaluate_alerts(
        readings, ["cache_key", time_column, "total_messages"], thresholds
    )
    is_share = col("signal_name").isin(
        *(signal.name for signal in SIGNALS if signal.is_share)
    )
    display = when(is_share, share_text("signal_value")).otherwise(
        rate_text("signal_value")
    )
    return tiles.withColumn("display", display).selectExpr(
        "cache_key",
        "signal_name",
        time_column,
        "total_messages",
        "signal_value",
        "display",
        "is_alert",
        "status",
    )


def get_trailing_points(
    df: DataFrame, key: str, order_by: list[str], points: int = CHART_POINTS
) -> DataFrame:
    """Return the last ``points`` rows per key according to ``order_by``, with ``point_no`` starting at 1 (oldest)."""
    latest = top_n_per_group(df, [key], [desc(name) for name in order_by], points)
    point_no = F.max("place").over(Window.partitionBy(key)) - expr("place - 1")
    return latest.withColumn("point_no", point_no).drop("place")


def summarize_snapshot_freshness(
    polls: DataFrame, goal_seconds: int = LATENCY_GOAL_SECONDS
) -> DataFrame:
    """Count polls per cache key by snapshot state: missing, no valid timestamp, fresh or stale.

    Snapshot timestamps have no date part, so each is assumed to be within twelve hours before or after its poll.
    """
    seconds_of_day = "60 * (60 * int(left(clock, 2)) + int(substr(clock, 4, 2))) + int(right(clock, 2))"
    age = expr(
        f"pmod(unix_seconds(polled_at) - ({seconds_of_day}) + {DAY // 2}, {DAY}) - {DAY // 2}"
    )
    return (
        with_column_no_pushdown(
            polls, "snapshot", parse_object("payload", "timestamp string")
        )
        .withColumn("clock", col("snapshot.timestamp"))
        .withColumn("age", when(col("clock").rlike(_CLOCK_PATTERN), age))
        .groupBy("cache_key")
        .agg(
            expr("count(*) AS poll_count"),
            expr("count_if(snapshot IS NULL) AS blank_polls"),
            expr("count_if(snapshot IS NOT NULL AND age IS NULL) AS undated_polls"),
            expr(f"count_if(age < {goal_seconds:d}) AS fresh_polls"),
            expr(f"count_if(age >= {goal_seconds:d}) AS stale_polls"),
            expr("max(age) AS max_age_seconds"),
            expr(
                "min_by(polled_at, struct(-age, polled_at)) FILTER (WHERE age IS NOT NULL) AS stalest_at"
            ),
        )
    )
