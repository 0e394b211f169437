"""Serialise chat messages to and from keyed JSON topic records, and run data quality checks on incoming records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_json

from chatgauge.frames import with_column_no_pushdown
from chatgauge.functions.json_objects import parse_string_fields
from chatgauge.functions.times import MICROS_PER_SECOND, parse_timestamp

POSITION_COLUMNS = ("topic", "partition_no", "record_offset")
MESSAGE_COLUMNS = ("id", "video_id", "author", "message", "ts", "platform")
OFFSETS_SCHEMA = (
    "topic string, partition_no int, record_count bigint, first_offset bigint, last_offset bigint, "
    "missing_offsets bigint, value_bytes bigint"
)

BATCH_SECONDS = 2
LATE_AFTER_SECONDS = 120
LATENCY_GOAL_SECONDS = 5

_JSON_FIELDS = (
    "id",
    "message_id",
    "video_id",
    "author",
    "message",
    "timestamp",
    "platform",
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_LAG_MICROS_EXPR = "unix_micros(arrived_at) - unix_micros(ts)"


def encode_records(messages: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``record_value``, serialised from the six message columns.

    Records are keyed by video id to preserve per-video message ordering on the topic.
    """
    fields = expr(
        "struct(id AS message_id, video_id, author, message, ts AS timestamp, platform)"
    )
    return messages.withColumns(
        {
            "record_key": expr("cast(nullif(video_id, '') AS binary)"),
            "record_value": to_json(fields, _JSON_OPTIONS).cast("binary"),
        }
    )


def decode_records(records: DataFrame, keep_bytes: bool = False) -> DataFrame:
    """Parse records into the six message columns and ``is_malformed``. Bad records are kept and never fail the job.

    Producers name the id field either ``id`` or ``message_id``, so both are accepted.
    """
    json_text = expr("try_validate_utf8(cast(record_value AS string))")
    parsed = with_column_no_pushdown(
        records, "_fields", parse_string_fields(json_text, _JSON_FIELDS)
    )
    return parsed.withColumns(
        {
            "id": expr("coalesce(_fields.id, _fields.message_id)"),
            "video_id": expr("_fields.video_id"),
            "author": expr("_fields.author"),
            "message": expr("_fields.message"),
            "ts": parse_timestamp("_fields.timestamp"),
            "platform": expr("_fields.platform"),
            "is_malformed": expr("_fields IS NULL"),
        }
    ).drop("_fields", *(() if keep_bytes else ("record_key", "record_value")))


def is_on_time(max_lag_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Check that a decoded record has an event time and arrived at most ``max_lag_seconds`` after it.

    Unlike a watermark, this depends only on the record itself, so it is deterministic on replay.
    """
    return expr(
        f"coalesce({_LAG_MICROS_EXPR} <= {max_lag_seconds * MICROS_PER_SECOND}, false)"
    )


def update_offset_stats(offset_stats: DataFrame, records: DataFrame) -> DataFrame:
    """Merge records into each topic partition's statistics: record count, offset range, missing offsets and bytes."""
    record_stats = records.selectExpr(
        "topic",
        "partition_no",
        "1L AS record_count",
        "record_offset AS first_offset",
        "record_offset AS last_offset",
        "coalesce(octet_length(record_value), 0L) AS value_bytes",
    )
    return (
        offset_stats.drop("missing_offsets")
        .unionByName(record_stats)
        .groupBy("topic", "partition_no")
        .agg(
            expr("sum(record_count) AS record_count"),
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr(
                "max(last_offset) - min(first_offset) + 1 - sum(record_count) AS missing_offsets"
            ),
            expr("sum(value_bytes) AS value_bytes"),
        )
    )


def flag_record_faults(
    decoded: DataFrame, max_lag_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Project each record to its metadata and data quality flags. Only malformed records keep their raw bytes."""
    return decoded.selectExpr(
        *POSITION_COLUMNS,
        "arrived_at",
        "video_id",
        "id",
        "is_malformed AS malformed",
        "NOT is_malformed AND id IS NULL AS no_id",
        "NOT is_malformed AND ts IS NULL AS no_ts",
        "NOT is_malformed AND message IS NULL AS no_message",
        "NOT is_malformed AND coalesce(video_id, '') = '' AS no_video",
        f"coalesce({_LAG_MICROS_EXPR} > {max_lag_seconds * MICROS_PER_SECOND}, false) AS late",
        "if(is_malformed, record_key, NULL) AS record_key",
        "if(is_malformed, record_value, NULL) AS record_value",
    )


def summarize_faults(faults: DataFrame) -> DataFrame:
    """Aggregate :func:`flag_record_faults` output into per-topic counts, including duplicates resent by producers."""
    flags = ("malformed", "no_id", "no_ts", "no_message", "no_video", "late")
    per_message = faults.groupBy("topic", "video_id", "id").agg(
        expr("count(*) AS record_count"),
        *(expr(f"count_if({flag}) AS {flag}") for flag in flags),
    )
    return per_message.groupBy("topic").agg(
        *(expr(f"sum({count}) AS {count}") for count in ("record_count", *flags)),
        expr("sum(if(id IS NULL, 0, record_count - 1)) AS resent"),
    )


def compute_lag_percentiles(
    decoded: DataFrame, goal_seconds: int = LATENCY_GOAL_SECONDS
) -> DataFrame:
    """Compute per-topic p50/p95/p99 scrape-to-arrival lag in microseconds, and count records under the latency goal.

    Percentiles are approximate: each task shuffles one fixed-size sketch per topic, with a rank error of 1 in 2,000.
    """
    return (
        decoded.selectExpr("topic", f"{_LAG_MICROS_EXPR} AS lag")
        .groupBy("topic")
        .agg(
            expr("count(lag) AS record_count"),
            expr(f"count_if(lag < {goal_seconds * MICROS_PER_SECOND}) AS under_goal"),
            expr("approx_percentile(lag, array(0.5, 0.95, 0.99), 2000) AS lags"),
        )
        .filter("record_count > 0")
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS lag_p50",
            "lags[1] AS lag_p95",
            "lags[2] AS lag_p99",
        )
    )
