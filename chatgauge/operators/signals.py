"""The six audience signals.

Signals are always derived from six raw counts. Unlike shares and rounded rates, counts are additive across tasks,
triggers, loads and time grains, and partial aggregation reduces a hot video to one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from chatgauge.functions.labels import normalized_labels
from chatgauge.functions.times import MINUTE, add_seconds, floor_timestamp


@dataclass(frozen=True)
class Signal:
    """A signal's name, source count column, type (share of all messages or rate) and snapshot JSON field."""

    name: str
    count: str
    is_share: bool
    json_field: str


CHAT_LOAD = Signal("s1_chat_load", "total_messages", False, "S1_Chat_Load")
TECH_HEALTH = Signal("s2_tech_health", "technical_messages", True, "S2_Tech_Health")
DEMAND_PRESSURE = Signal(
    "s3_demand_pressure", "request_messages", False, "S3_Demand_Pressure"
)
BACKSEAT_PRESSURE = Signal(
    "s4_backseat_pressure", "backseat_messages", True, "S4_Backseat_Pressure"
)
TOXIC_PRESSURE = Signal(
    "s5_toxic_pressure", "toxic_messages", False, "S5_Toxic_Pressure"
)
ENGAGEMENT_HEAT = Signal(
    "s6_engagement_heat", "engaged_messages", False, "S6_Engagement_Heat"
)
SIGNALS = (
    CHAT_LOAD,
    TECH_HEALTH,
    DEMAND_PRESSURE,
    BACKSEAT_PRESSURE,
    TOXIC_PRESSURE,
    ENGAGEMENT_HEAT,
)

COUNT_COLUMNS = tuple(signal.count for signal in SIGNALS)
SIGNAL_COLUMNS = tuple(signal.name for signal in SIGNALS)
READING_COLUMNS = ("total_messages", *SIGNAL_COLUMNS)

TOXIC_LABELS = ("aggressive_toxic", "severe_toxic")

_FLAG_COUNTS = {
    "is_technical": TECH_HEALTH.count,
    "is_request": DEMAND_PRESSURE.count,
    "is_backseat": BACKSEAT_PRESSURE.count,
    "is_toxic": TOXIC_PRESSURE.count,
    "is_engaged": ENGAGEMENT_HEAT.count,
}
FLAG_COLUMNS = tuple(_FLAG_COUNTS)


def flag_messages(
    labelled: DataFrame, toxic_labels: Collection[str] = TOXIC_LABELS
) -> DataFrame:
    """Normalise the three labels and add a non-null boolean flag for each label-driven signal."""
    return labelled.withColumns(normalized_labels()).withColumns(
        {
            "is_technical": expr("interaction_type <=> 'technical_issue'"),
            "is_request": expr("interaction_type <=> 'viewer_request'"),
            "is_backseat": expr("interaction_type <=> 'performance_feedback'"),
            "is_toxic": coalesce(col("toxicity").isin(*toxic_labels), lit(False)),
            "is_engaged": expr(
                "interaction_type <=> 'reaction' OR emotion <=> 'excitement'"
            ),
        }
    )


def message_count_aggs() -> list[Column]:
    """Return aggregate expressions that compute the six counts from flagged messages."""
    flag_aggs = (
        expr(f"count_if({flag}) AS {count}") for flag, count in _FLAG_COUNTS.items()
    )
    return [expr("count(*) AS total_messages"), *flag_aggs]


def sum_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum each count column."""
    return [expr(f"sum({count}) AS {count}") for count in COUNT_COLUMNS]


def count_by_window(
    labelled: DataFrame,
    keys: Sequence[str] = ("video_id",),
    seconds: int = MINUTE,
    time_column: str = "ts",
    toxic_labels: Collection[str] = TOXIC_LABELS,
) -> DataFrame:
    """Compute the six counts per key and epoch-aligned ``window_start``. Rows with a null timestamp are dropped."""
    flagged = flag_messages(labelled.filter(f"{time_column} IS NOT NULL"), toxic_labels)
    return flagged.groupBy(
        *keys, floor_timestamp(time_column, seconds).alias("window_start")
    ).agg(*message_count_aggs())


def to_message_counts(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project each message to its keys and six 0/1 counts, so it can be summed with stored counts."""
    count_exprs = (f"bigint({flag}) AS {count}" for flag, count in _FLAG_COUNTS.items())
    return flag_messages(labelled).selectExpr(
        *keys, "1L AS total_messages", *count_exprs
    )


def explode_sliding_windows(
    df: DataFrame, seconds: int, slide_seconds: int
) -> DataFrame:
    """Explode each row into every window of ``seconds`` that contains it. ``window_start`` must be slide-aligned."""
    exploded = df.withColumn(
        "_age",
        expr(f"explode(sequence(0, {seconds - slide_seconds}, {slide_seconds}))"),
    )
    window_start = expr("timestamp_seconds(unix_seconds(window_start) - _age)")
    return exploded.withColumn("window_start", window_start).drop("_age")


def _round_ratio(numerator: str, denominator: str) -> Column:
    """Round an integer ratio half up to four decimal places. Floating-point rounding would get some ties wrong."""
    return expr(
        f"((20000 * {numerator} + {denominator}) div (2 * {denominator})) / 1e4"
    )


def with_signals(counts: DataFrame, minutes: Fraction | int | str = 1) -> DataFrame:
    """Add the six signal columns. ``minutes`` is the duration each row covers, as a number or a column name."""
    scale, divisor = (
        (1, minutes)
        if isinstance(minutes, str)
        else (minutes.denominator, str(minutes.numerator))
    )
    return counts.withColumns(
        {
            signal.name: (
                _round_ratio(signal.count, "total_messages")
                if signal.is_share
                else _round_ratio(f"{signal.count} * {scale}", divisor)
            )
            for signal in SIGNALS
        }
    )


def select_window_readings(
    signals: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Select the output schema: keys, window start and end, total message count and the six signals."""
    with_window_end = signals.withColumn(
        "window_end", add_seconds("window_start", seconds)
    )
    return with_window_end.selectExpr(
        *keys, "window_start", "window_end", *READING_COLUMNS
    )


def window_signals(
    labelled: DataFrame,
    keys: Sequence[str] = ("video_id",),
    seconds: int = MINUTE,
    time_column: str = "ts",
) -> DataFrame:
    """Compute the six signals for each key and non-empty window. Rates are per minute."""
    counts = count_by_window(labelled, keys, seconds, time_column)
    return select_window_readings(
        with_signals(counts, Fraction(seconds, MINUTE)), keys, seconds
    )


def compute_per_second_signals(
    labelled: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Compute legacy signals over one-minute windows: rates are per second and only ``aggressive_toxic`` is toxic."""
    counts = count_by_window(
        labelled, keys, MINUTE, time_column, toxic_labels=("aggressive_toxic",)
    )
    return select_window_readings(with_signals(counts, MINUTE), keys, MINUTE)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("window_start",)
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Each task shuffles only one candidate per key."""
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS newest"
    )
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "newest.*")


def unpivot_signals(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the six signal columns into rows of ``signal_name`` and ``signal_value``."""
    return readings.unpivot(
        list(keys), list(SIGNAL_COLUMNS), "signal_name", "signal_value"
    )
