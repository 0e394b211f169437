"""Test signals, alerts, episodes and snapshots against hand-computed results. All rows and payloads are synthetic."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from chatgauge.frames import create_small_df
from chatgauge.functions.formats import rate_text, share_text
from chatgauge.operators import alerts, episodes, signals, snapshots
from chatgauge.operators.alerts import Thresholds
from chatgauge.plans import signals as queries
from tests.support import (
    assert_approx_quantile,
    time_at,
    collect_dicts,
    table,
    collect_sorted_tuples,
)

MIXED_LABELS = [
    ("neutral", "non_toxic", "technical_issue"),
    ("neutral", "Aggressive_Toxic\xa0", "\tTECHNICAL_ISSUE"),
    ("Excitement\r\n", "non_toxic", "viewer_request"),
    ("neutral", "severe_toxic", "performance_feedback"),
    ("excitement", "non_toxic", "reaction"),
    (None, "non_toxic", "reaction"),
    ("neutral", "unknown", "other"),
    (None, None, None),
]
TOXIC = (None, "severe_toxic", None)
ENGAGED = (None, None, "reaction")


def messages(count, minute, labels, video="v", author="a"):
    return [
        (None, video, author, None, time_at(minute, second), None, *labels)
        for second in range(count)
    ]


def make_history_df(spark, *groups):
    return table(spark, "chat_history", [row for group in groups for row in group])


def mixed_label_history(spark):
    return make_history_df(
        spark,
        *(messages(1, 0, labels) for labels in MIXED_LABELS),
        [(None,) * 6 + TOXIC],
    )


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [(2, (8, 240, 0.25, 30, 0.125, 60, 90)), (60, (8, 8, 0.25, 1, 0.125, 2, 3))],
)
def test_rates_are_per_minute_regardless_of_window_size(spark, seconds, expected):
    windows_df = signals.window_signals(mixed_label_history(spark), seconds=seconds)
    assert collect_sorted_tuples(windows_df, "*") == [
        ("v", time_at(), time_at(seconds=seconds), *expected)
    ]


def test_legacy_signals_are_per_second_and_count_only_aggressive_toxicity(spark):
    batches_df = signals.compute_per_second_signals(
        mixed_label_history(spark), [], "ts"
    )
    assert collect_sorted_tuples(batches_df, *signals.READING_COLUMNS) == [
        (8, 0.1333, 0.25, 0.0167, 0.125, 0.0167, 0.05)
    ]


def test_ratios_match_exact_decimal_half_up_rounding(spark):
    fractions = [
        (numerator, total)
        for total in (3, 160, 800, 20_000, 10**12)
        for numerator in range(min(total, 200))
    ]
    schema = ", ".join(f"{column} bigint" for column in signals.COUNT_COLUMNS)
    counts_df = create_small_df(
        spark,
        [(total, numerator, 0, 0, 0, 0) for numerator, total in fractions],
        schema,
    )
    for row in collect_dicts(signals.with_signals(counts_df)):
        exact_ratio = Decimal(row["technical_messages"]) / row["total_messages"]
        assert row["s2_tech_health"] == float(
            exact_ratio.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )


def test_signal_alerts_only_strictly_above_threshold(spark):
    technical = (None, None, "technical_issue")
    unlabelled = (None, None, None)
    history_df = make_history_df(
        spark,
        messages(2, 0, technical),
        messages(18, 0, unlabelled),
        messages(21, 1, technical),
    )
    statuses_df = alerts.evaluate_alerts(
        signals.window_signals(history_df), ["window_start"]
    ).filter("signal_name < 's3'")
    assert collect_sorted_tuples(
        statuses_df, "window_start", "signal_value", "status"
    ) == [
        (time_at(0), 0.1, "Stable"),
        (time_at(0), 20, "Normal"),
        (time_at(1), 1, "Critical"),
        (time_at(1), 21, "High Load"),
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"s1_chat_load": 100.5},
        {"s2_tech_health": 1.01},
        {"s5_toxic_pressure": -1},
        {"s6_engagement_heat": math.nan},
    ],
)
def test_out_of_range_thresholds_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Thresholds(**setting)


def test_episodes_span_midnight_and_end_at_non_alerting_or_missing_minutes(spark):
    counts = {0: 6, 1: 9, 2: 9, 3: 5, 4: 7, 6: 8}
    toxic_groups = [
        messages(count, minute, TOXIC, video=None) for minute, count in counts.items()
    ]
    history_df = make_history_df(
        spark,
        *toxic_groups,
        messages(16, 1, ENGAGED, video=None),
        messages(6, 3, TOXIC, video=""),
    )
    assert collect_sorted_tuples(
        episodes.alert_episodes(signals.window_signals(history_df)), "*"
    ) == [
        (None, "TOXIC ATTACK", time_at(0), time_at(3), 3, 9, time_at(1)),
        (None, "TOXIC ATTACK", time_at(4), time_at(5), 1, 7, time_at(4)),
        (None, "TOXIC ATTACK", time_at(6), time_at(7), 1, 8, time_at(6)),
        (None, "VIRAL MOMENT", time_at(1), time_at(2), 1, 16, time_at(1)),
        ("", "TOXIC ATTACK", time_at(3), time_at(4), 1, 6, time_at(3)),
    ]


def test_episodes_match_generated_alert_runs_across_multiple_days(spark):
    rng, minute, runs = random.Random(11), 2, []
    for length in [1440, 3 * 1440, *rng.choices([1, 2, 50, 700, 1500], k=30)]:
        runs.append({minute + step: rng.randrange(6, 40) for step in range(length)})
        minute += length + rng.choice([1, 2, 900])
    rows = [
        ("v", time_at(minute), float(value), 0.0)
        for run in runs
        for minute, value in run.items()
    ]
    schema = "video_id string, window_start timestamp, s5_toxic_pressure double, s6_engagement_heat double"
    assert collect_sorted_tuples(
        episodes.alert_episodes(create_small_df(spark, rows, schema)), "*"
    ) == [
        (
            "v",
            "TOXIC ATTACK",
            time_at(min(run)),
            time_at(max(run) + 1),
            len(run),
            max(run.values()),
            time_at(max(run, key=run.get)),
        )
        for run in runs
    ]


def test_attack_authors_counts_null_authors_only_in_total(spark):
    first_minute_groups = [
        messages(2, 0, TOXIC, None, author) for author in ("b", "Z", None)
    ]
    history_df = make_history_df(
        spark,
        *first_minute_groups,
        messages(6, 1, TOXIC, None, "c"),
        messages(9, 5, TOXIC, None, None),
    )
    assert collect_sorted_tuples(
        episodes.attack_authors(history_df, per_attack=2), "*"
    ) == [
        (None, time_at(0), 1, "c", 6, time_at(1), 12),
        (None, time_at(0), 2, "Z", 2, time_at(0), 12),
    ]


def test_clip_offsets_are_relative_to_first_chat_minute(spark):
    engaged_groups = [
        messages(count, minute, ENGAGED)
        for minute, count in {-10: 1, 0: 16, 1: 17, 5: 30, 9: 17}.items()
    ]
    history_df = make_history_df(
        spark,
        *engaged_groups,
        messages(3, 1, TOXIC),
        messages(40, 0, ENGAGED, video=""),
    )
    assert collect_sorted_tuples(
        episodes.viral_highlights(signals.window_signals(history_df), per_video=2), "*"
    ) == [
        ("v", 1, time_at(5), 30, 900, 960, 30),
        ("v", 2, time_at(0), 17, 600, 720, 36),
    ]


def test_threshold_sweep_compares_ratios_as_decimals_and_counts_null_video_id(spark):
    history_df = make_history_df(
        spark,
        messages(3, 0, (None, None, "technical_issue"), None),
        messages(17, 0, (None,) * 3, None),
    )
    sweep_df = alerts.threshold_sweep(signals.window_signals(history_df))
    assert sweep_df.count() == 126
    alerting_df = sweep_df.filter("alert_minutes > 0 AND signal_name != 's1_chat_load'")
    assert collect_sorted_tuples(alerting_df, "threshold", "alert_videos") == [
        (0, 1),
        (0.05, 1),
        (0.1, 1),
    ]


def test_signal_percentiles_are_within_rank_tolerance(spark, data_dir):
    minute_signals = queries.window_signals(spark, data_dir).toArrow()
    report = collect_sorted_tuples(queries.signal_percentiles(spark, data_dir), "*")
    assert [row[:2] for row in report] == [
        (name, p) for name in signals.SIGNAL_COLUMNS for p in (50, 90, 95, 99)
    ]
    for name, percentile, minute_count, value in report:
        assert minute_count == minute_signals.num_rows
        assert_approx_quantile(
            value, minute_signals[name].to_pylist(), percentile / 100
        )


def test_decode_snapshots_defaults_missing_and_invalid_numbers_to_zero(spark):
    payloads = [
        "{}",
        '{"total_messages": 2.5, "S1_Chat_Load": "7", "S2_Tech_Health": [1], "S6_Engagement_Heat": 3, "timestamp": 5}',
        '{"total_messages": 4, "S1_Chat_Load": "NaN", "s2_tech_health": 0.5, "S6_Engagement_Heat": 1e-2}',
        '{"total_messages": 99999999999999999999, "S1_Chat_Load": true, "S2_Tech_Health": "",'
        ' "S6_Engagement_Heat": {}}',
        *[
            None,
            "",
            "[]",
            '{"total_messages": 4, "S1_Chat_Load": 34.',
            '{"total_messages": "4"',
        ],
    ]
    polls_df = table(
        spark,
        "signal_polls",
        [
            (poll_id, "k", time_at(), payload)
            for poll_id, payload in enumerate(payloads)
        ],
    )
    columns = [
        "poll_id",
        "clock",
        "total_messages",
        "s1_chat_load",
        "s2_tech_health",
        "s6_engagement_heat",
    ]
    assert collect_sorted_tuples(snapshots.decode_snapshots(polls_df), *columns) == [
        (0, None, 0, 0, 0, 0),
        (1, "5", 0, 0, 0, 3),
        (2, None, 4, 0, 0, 0.01),
        (3, None, 0, 0, 0, 0),
    ]


def test_rate_and_percentage_formatting_uses_decimal_rounding(spark):
    cases = {
        1e-9: ("0.00", "0.00%"),
        0.00115: ("0.00", "0.12%"),
        0.125: ("0.13", "12.50%"),
        1.005: ("1.01", "100.50%"),
        1234567.0: ("1234567.00", "123456700.00%"),
        1e40: (f"1{'0' * 40}.00", f"1{'0' * 42}.00%"),
    }
    values_df = create_small_df(spark, [(value,) for value in cases], "value double")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            values_df, "value", rate_text("value"), share_text("value")
        )
    ] == [*cases.values()]


def test_trailing_points_partition_by_key_and_break_ties_by_poll_id(spark):
    rows = [
        ("a", time_at(0), 9),
        ("a", time_at(1), 2),
        ("a", time_at(1), 1),
        ("b", time_at(5), 3),
    ]
    polls_df = create_small_df(
        spark, rows, "cache_key string, polled_at timestamp, poll_id bigint"
    )
    points_df = snapshots.get_trailing_points(
        polls_df, "cache_key", ["polled_at", "poll_id"], points=2
    )
    assert collect_sorted_tuples(points_df, "cache_key", "point_no", "poll_id") == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 1, 3),
    ]
