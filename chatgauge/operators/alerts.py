"""Alert thresholds, status evaluation and threshold tuning reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
)

from chatgauge.functions.common import nested_literal
from chatgauge.operators.signals import Signal, unpivot_signals


@dataclass(frozen=True)
class AlertRule:
    """A signal's maximum allowed threshold and its alerting and non-alerting status labels."""

    maximum: float
    alerting: str
    quiet: str


RULES = {
    "s1_chat_load": AlertRule(100, "High Load", "Normal"),
    "s2_tech_health": AlertRule(1, "Critical", "Stable"),
    "s3_demand_pressure": AlertRule(50, "High Demand", "Normal"),
    "s4_backseat_pressure": AlertRule(1, "Annoying", "Chill"),
    "s5_toxic_pressure": AlertRule(50, "TOXIC ATTACK", "Safe"),
    "s6_engagement_heat": AlertRule(50, "VIRAL MOMENT", "Normal"),
}


@dataclass(frozen=True)
class Thresholds:
    """The value that each signal must exceed to trigger an alert."""

    s1_chat_load: float = 20
    s2_tech_health: float = 0.1
    s3_demand_pressure: float = 10
    s4_backseat_pressure: float = 0.3
    s5_toxic_pressure: float = 5
    s6_engagement_heat: float = 15

    def __post_init__(self) -> None:
        for name, rule in RULES.items():
            if not 0 <= self[name] <= rule.maximum:
                raise ValueError(
                    f"the threshold of {name} must lie between 0 and {rule.maximum}, not {self[name]}"
                )

    def __getitem__(self, name: str) -> float:
        return float(getattr(self, name))

    def exceeded(self, signal: Signal) -> Column:
        """Return whether the signal's column is strictly above its threshold."""
        return col(signal.name) > self[signal.name]


def _lookup_by_signal(values: Mapping[str, object], value_type: str) -> Column:
    return element_at(
        nested_literal(values, f"map<string, {value_type}>"), col("signal_name")
    )


def evaluate_alerts(
    readings: DataFrame, keys: Sequence[str], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per reading and signal, with its ``threshold``, ``is_alert`` and ``status``."""
    rules = {
        name: {
            "threshold": thresholds[name],
            "alerting": rule.alerting,
            "quiet": rule.quiet,
        }
        for name, rule in RULES.items()
    }
    return (
        unpivot_signals(readings, keys)
        .withColumn(
            "rule",
            _lookup_by_signal(
                rules, "struct<threshold: double, alerting: string, quiet: string>"
            ),
        )
        .selectExpr("*", "rule.threshold", "signal_value > rule.threshold AS is_alert")
        .selectExpr(
            "* EXCEPT (rule)", "if(is_alert, rule.alerting, rule.quiet) AS status"
        )
    )


def threshold_sweep(minutes: DataFrame, steps: int = 20) -> DataFrame:
    """Count the minutes and videos that would alert at evenly spaced thresholds across each signal's range.

    Minutes are pre-aggregated by the number of thresholds they exceed, so only the aggregated counts are
    exploded to one row per threshold.
    """
    grid = {
        name: [step * rule.maximum / steps for step in range(steps + 1)]
        for name, rule in RULES.items()
    }
    thresholds = _lookup_by_signal(grid, "array<double>")
    num_exceeded = size(
        F.filter(thresholds, lambda threshold: col("signal_value") > threshold)
    )
    alert_counts = (
        unpivot_signals(minutes, ["video_id"])
        .filter("signal_value > 0")
        .groupBy("signal_name", "video_id", num_exceeded.alias("exceeded"))
        .agg(expr("count(*) AS minutes"))
        .withColumn("step_no", expr("explode(sequence(0, exceeded - 1))"))
        .groupBy("signal_name", "step_no")
        .agg(
            expr("sum(minutes) AS alert_minutes"),
            expr("count(DISTINCT struct(video_id)) AS alert_videos"),
        )
    )
    grid_df = (
        minutes.sparkSession.range(1, numPartitions=1)
        .select(
            explode(nested_literal(grid, "map<string, array<double>>")).alias(
                "signal_name", "thresholds"
            )
        )
        .selectExpr("signal_name", "posexplode(thresholds) AS (step_no, threshold)")
    )
    return grid_df.join(alert_counts, ["signal_name", "step_no"], "left").fillna(
        0, ["alert_minutes", "alert_videos"]
    )


def signal_percentiles(
    minutes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate each signal's percentiles over all minutes, using fixed-size sketches with a 1/10,000 rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    value_by_percentile = map_from_arrays(lit(list(percentiles)), "found")
    return (
        unpivot_signals(minutes, [])
        .groupBy("signal_name")
        .agg(
            expr("count(*) AS minute_count"),
            percentile_approx("signal_value", quantiles, 10_000).alias("found"),
        )
        .select("*", explode(value_by_percentile).alias("percentile", "approx_value"))
        .selectExpr("signal_name", "percentile", "minute_count", "approx_value")
    )
